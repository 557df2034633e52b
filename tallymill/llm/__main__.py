"""``python -m tallymill.llm REPORT DATA_DIR`` shows or saves one of the corpus reports."""

import inspect

from tallymill.cli import main
from tallymill.llm import reports

if __name__ == "__main__":
    functions = inspect.getmembers(reports, inspect.isfunction)
    main(
        functions={
            name: f
            for name, f in functions
            if "data_dir" in inspect.signature(f).parameters
        }
    )
