"""Parameters shared by the query plans."""

from __future__ import annotations

# The instant the stored tables are reported at: reports and lookbacks run as of it.
AS_OF = "2024-03-15 00:00:00"
# Search term of the dashboard's default video search.
SEARCH_QUERY = "v7"
# Video ids the presence check is asked about: a common id, other cases, a
# longer id, a padded id and an id that does not exist.
PRESENCE_QUERIES = ("v7", "V7", "v70", "v7 ", "v999999999")
