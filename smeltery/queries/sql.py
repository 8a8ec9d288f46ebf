"""DuckDB SQL fragments shared by several queries. Subqueries are returned in parentheses."""

from collections.abc import Callable, Sequence

from smeltery.queries.export import EXPORT_RUN, UNION_ORDER
from smeltery.shop import CATEGORIES, PRIMARY_KEYS, SCHEMAS, STATUSES
from smeltery.stamps import METADATA_COLUMNS, Run


def source_column_list(table: str) -> str:
    return ", ".join(SCHEMAS[table].names)


def with_metadata_sql(table: str, run: Run) -> str:
    """Build SQL that adds a run's ingestion metadata columns to a source table."""
    return f"""(
        SELECT *, DATE '{run.day}' AS ingestion_date, TIMESTAMP '{run.run_time}' AS ingestion_timestamp,
               '{run.run_id}' AS run_id,
               {run.day.year} AS year, {run.day.month} AS month, {run.day.day} AS day
        FROM src_{table})"""


def current_sql(
    table: str, where: str = "true", landed: str | None = None, per: str | None = None
) -> str:
    """Build SQL for the latest row per primary key (or `per` columns) in the Bronze table (or `landed` relation)."""
    sort_columns = [
        "ingestion_timestamp",
        "run_id",
        "ingestion_date",
        *SCHEMAS[table].names,
        "year",
        "month",
        "day",
    ]
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in sort_columns)
    return f"""(
        SELECT * FROM {landed or f"bronze_{table}"} WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY {per or PRIMARY_KEYS[table]} ORDER BY {order_by}) = 1)"""


def current_after_run_sql(table: str) -> str:
    """Build SQL for the current rows after the export's source table is appended to its history."""
    return current_sql(
        table,
        landed=f"(SELECT * FROM bronze_{table} UNION ALL {with_metadata_sql(table, EXPORT_RUN)})",
    )


def differences_sql(
    table: str, new_sql: str, old_sql: str, new_only_label: str, old_only_label: str
) -> str:
    """Build SQL that diffs two relations by primary key, reporting the difference type and changed columns."""
    key = PRIMARY_KEYS[table]
    columns = SCHEMAS[table].names
    diff_exprs = ", ".join(
        f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
        for name in columns
    )
    return f"""(
        SELECT coalesce(a.{key}, b.{key}) AS record_id,
               CASE WHEN b.{key} IS NULL THEN '{new_only_label}' WHEN a.{key} IS NULL THEN '{old_only_label}'
                    ELSE 'changed' END AS difference,
               CASE WHEN a.{key} = b.{key} THEN concat_ws(',', {diff_exprs}) END AS changed_columns
        FROM {new_sql} a FULL JOIN {old_sql} b ON a.{key} = b.{key}
        WHERE record_id IS NOT NULL AND concat_ws(',', {diff_exprs}) <> '')"""


def daily_states_sql(table: str) -> str:
    """Build SQL for the latest row per non-null primary key and ingestion date."""
    return current_sql(
        table,
        f"{PRIMARY_KEYS[table]} IS NOT NULL",
        per=f"{PRIMARY_KEYS[table]}, ingestion_date",
    )


def union_per_table_sql(build_table_sql: Callable[[str], str]) -> str:
    """Build SQL that unions one query per shop table, tagging each row with `table_name`."""
    selects = [
        f"SELECT '{table}' AS table_name, * FROM ({build_table_sql(table)})"
        for table in PRIMARY_KEYS
    ]
    return f"({' UNION ALL BY NAME '.join(selects)})"


def union_shop_tables_sql(
    build_table_sql: Callable[[str], str],
    metadata_columns: Sequence[str] = METADATA_COLUMNS,
) -> str:
    """Build SQL that unions the three tables by column name, with the metadata columns last."""
    data_columns = dict.fromkeys(
        name for table in UNION_ORDER for name in SCHEMAS[table].names
    )
    return f"(SELECT table_name, {', '.join([*data_columns, *metadata_columns])} FROM {union_per_table_sql(build_table_sql)})"


def divide_half_up_sql(dividend: str, divisor: str) -> str:
    """Build SQL that divides integers, rounding half away from zero without converting to double."""
    return f"(sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)))"


REVENUE_METRICS_SQL = f"""
    sum(total_amount)::DECIMAL(22,2) AS total_revenue, count(order_id) AS order_count,
    ({divide_half_up_sql("(sum(total_amount) * 1000000)::HUGEINT", "count(total_amount)")}::DECIMAL(20,0)
        * 0.000001)::DECIMAL(16,6) AS avg_order_value"""


def category_revenue_sql(orders: str, products: str) -> str:
    return f"""(
        SELECT category, {REVENUE_METRICS_SQL}
        FROM {orders} o JOIN {products} p USING (product_id)
        WHERE status = 'completed' GROUP BY category)"""


def status_summary_sql(orders: str) -> str:
    return f"""(
        SELECT status, count(order_id) AS order_count, sum(total_amount)::DECIMAL(22,2) AS total_revenue,
               {divide_half_up_sql("10000 * count(order_id)", "sum(count(order_id)) OVER ()")} / 100 AS pct_of_total
        FROM {orders} o GROUP BY status)"""


def customer_ranking_sql(orders: str, customers: str, within: str = "") -> str:
    return f"""(
        SELECT customer_id, first_name || ' ' || last_name AS full_name, country,
               sum(total_amount)::DECIMAL(22,2) AS total_spent, count(order_id) AS order_count,
               dense_rank() OVER ({within} ORDER BY sum(total_amount) DESC NULLS LAST)::INT AS rank
        FROM {orders} o JOIN {customers} c USING (customer_id)
        GROUP BY customer_id, first_name, last_name, country)"""


def all_marts_sql(build_current_sql: Callable[[str], str]) -> str:
    """Build SQL that computes the three marts from the given current rows and unions them, tagged with `mart`."""
    return f"""(
        WITH silver_orders AS {build_current_sql("orders")}
        SELECT 'revenue_by_category' AS mart, *
        FROM {category_revenue_sql("silver_orders", build_current_sql("products"))}
        UNION ALL BY NAME
        SELECT 'orders_summary_by_status' AS mart, * FROM {status_summary_sql("silver_orders")}
        UNION ALL BY NAME
        SELECT 'top_customers' AS mart, * FROM {customer_ranking_sql("silver_orders", build_current_sql("customers"))})"""


def spellings_sql(table: str, column: str) -> str:
    """Build SQL that lists each distinct spelling in a source column with its row count and canonical form."""
    normalized = rf"lower(regexp_replace({column}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))"
    canonical_values = {"status": STATUSES, "category": CATEGORIES}.get(column, ())
    canonical_cases = " ".join(
        f"WHEN {normalized} = lower('{value}') THEN '{value}'"
        for value in canonical_values
    )
    return f"""(
        SELECT {column} AS spelling, count(*) AS row_count,
               CASE {canonical_cases} WHEN {normalized} <> ''
                    THEN first({column}) OVER (PARTITION BY {normalized} ORDER BY count(*) DESC, {column}) END AS standard
        FROM src_{table} WHERE {column} IS NOT NULL GROUP BY {column})"""
