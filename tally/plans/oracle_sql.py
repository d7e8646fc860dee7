"""SQL statements of what queries return, keyed by query name, for cross-checking in DuckDB."""

from tally.plans.billing_sql import BILLING_SQL
from tally.plans.migration_sql import MIGRATION_SQL

ORACLE_SQL = {**BILLING_SQL, **MIGRATION_SQL}
