"""The monthly sales fact table: line items enriched with order and dimension attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tallyweir.sources.folders import Folder, ScratchSpace, resolve_work_folder
from tallyweir.sources.loads import Source
from tallyweir.sources.stored import DatePartitionedTable, StoredTable
from tallyweir.sources.tables import SCHEMAS

_INPUT_TABLES = ("lineitem", "orders", "customer", "part", "supplier")
_MEASURE_COLUMNS = ("l_quantity", "l_extendedprice", "l_discount")
_LOOKUP_RESULT_SCHEMA = (
    "outcome string, order_month date, o_custkey bigint, c_mktsegment string, p_brand string,"
    " s_nationkey int"
)


def sales_table(work_folder: Folder) -> DatePartitionedTable:
    """Return the sales fact table. Pass a month's first day to `read_date` to read that month."""
    return DatePartitionedTable(
        work_folder / "sales",
        f"l_orderkey bigint, l_linenumber int, l_partkey bigint, l_suppkey bigint, {_LOOKUP_RESULT_SCHEMA},"
        " l_quantity double, revenue double",
        "order_month",
    )


def get_rejected_lines_table(work_folder: Folder) -> StoredTable:
    """Return the quarantine table: full invalid lines with their outcome and lookup results."""
    return StoredTable(
        work_folder / "quarantine", f"{SCHEMAS['lineitem']}, {_LOOKUP_RESULT_SCHEMA}"
    )


def validate_sales(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    parts: DataFrame,
    suppliers: DataFrame,
) -> DataFrame:
    """Join each line to its order and dimensions, and add `outcome`, `order_month` and `revenue`.

    The right side of each join has a unique join key and comes directly from a shuffle, so adaptive
    query execution (AQE) can split a skewed order, customer, part or supplier.
    """
    is_finite = " AND ".join(
        f"abs({name}) < double('infinity')" for name in _MEASURE_COLUMNS
    )
    outcome = f"""
        CASE WHEN o_orderkey IS NULL THEN 'no_order'
             WHEN o_orderdate IS NULL THEN 'no_date'
             WHEN c_custkey IS NULL THEN 'no_customer'
             WHEN p_partkey IS NULL THEN 'no_part'
             WHEN s_suppkey IS NULL THEN 'no_supplier'
             WHEN {is_finite} THEN 'loaded'
             ELSE 'bad_measure' END
    """
    revenue = expr("l_extendedprice * (1 - l_discount)")
    enriched_orders = orders.join(customers, expr("o_custkey = c_custkey"), "left")
    return (
        lines.join(parts, expr("l_partkey = p_partkey"), "left")
        .join(suppliers, expr("l_suppkey = s_suppkey"), "left")
        .join(enriched_orders, expr("l_orderkey = o_orderkey"), "left")
        .withColumn("outcome", expr(outcome))
        .withColumn("order_month", expr("trunc(date(o_orderdate), 'month')"))
        .withColumn("revenue", when(col("outcome") == "loaded", revenue))
    )


def sales_fact_load(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Load line items into a sales table partitioned by month, and quarantine invalid ones.

    Returns the union of both tables, one row per line. The outcome is the first that applies of
    no_order, no_date, no_customer, no_part, no_supplier and bad_measure (a quantity, price or
    discount that is not a finite number), or loaded otherwise. Nothing is stored if the row count
    does not match the input.

    A change to any input can change the outcome of an existing line, so both tables are rebuilt
    when the files change or after an interrupted run. Otherwise, a rerun is a no-op.
    """
    work_folder = resolve_work_folder(spark, "sales_fact_load", work_dir)
    sales = sales_table(work_folder)
    quarantine = get_rejected_lines_table(work_folder)
    sources = [Source.open(spark, data_dir, name) for name in _INPUT_TABLES]
    files = [source.stamps for source in sources]
    if (
        sales.progress.get("files") != files
        or quarantine.progress.get("files") != files
    ):
        with ScratchSpace("sales_fact_load") as scratch:
            validated = validate_sales(*(source.rows for source in sources))
            validated = scratch.keep(
                validated.select(*quarantine.schema.names, "revenue")
            )
            if (actual := validated.count()) != (expected := sources[0].rows.count()):
                raise ValueError(
                    f"{expected} lines became {actual} rows: a key is not unique"
                )
            quarantine.replace(validated.filter("outcome != 'loaded'"), files=files)
            sales.replace(validated.filter("outcome = 'loaded'"), files=files)
    all_lines = sales.read().unionByName(quarantine.read(), allowMissingColumns=True)
    return all_lines.select(*sales.schema.names)
