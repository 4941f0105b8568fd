"""starling: a Spark-native campus data warehouse.

Builds a star schema of academic, HR and finance data from raw staging
extracts and activity feeds, answers the dashboard reports over it, and runs
clustering, pass prediction and anomaly detection, all as DataFrame and
MLlib jobs that scale out on a Spark cluster.

Package layout:

- ``functions``: column expressions (text cleansing, calendar parts,
  reproducible hashed draws).
- ``sources``: staged table readers with declared schemas, CSV and JDBC
  sources and sinks, document flattening, extracts.
- ``operators``: DataFrame operators (conforming dimensions, fact builders,
  dense ids, pool draws, integrity checks, feed hygiene, reports, ML).
- ``plans``: end-to-end jobs over a folder of staged tables.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

from starling.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
