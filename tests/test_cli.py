"""Test the command-line interface."""

from tallymill import catalog, cli


def test_help_lists_every_job_and_report():
    usage = cli.build_parser().format_help()
    assert all(
        name in usage for name in catalog.discover_jobs() | catalog.discover_reports()
    )
