"""Clean, transform and analyse the nodes, ways and relations of a crowdsourced street map.

The input is a table of elements whose attributes are unparsed strings: ``element_no, kind, id,
lat, lon, user_name, uid, version, changeset, edited_at``, the ``(k, v)`` list ``tags`` and, for
ways, the node reference list ``nd_refs``. Input elements are not deduplicated.
"""
