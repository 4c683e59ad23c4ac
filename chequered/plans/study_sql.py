"""DuckDB reference SQL for the study queries that can be expressed in SQL."""

from chequered.plans.ingest_sql import RACES

FIRST_RACES = f"""
SELECT session_key, meeting_key, year, location,
       row_number() OVER (PARTITION BY year ORDER BY location NULLS LAST, session_key)::INT AS place
FROM ({RACES}) QUALIFY place <= 24
"""
