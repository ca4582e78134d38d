"""Aircraft position analytics on Apache Spark: from landed snapshots to curated tables."""

from airtrace.session import build_session
from airtrace.sources.catalog import Catalog
from airtrace.sources.landing import Landing

__all__ = ["Catalog", "Landing", "build_session"]
