"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

_PROFILE_FIELDS = (
    "display_name string, plan_id bigint, market string, invited_by bigint"
)

SCHEMAS = {
    # One row per delivery. Rows that share an event_id are exact duplicates, so `distinct` over
    # event_id and any other columns leaves one row per event, and deduplicates map-side before
    # the shuffle.
    "activity_log": (
        "event_id bigint, received_at timestamp_ntz, event_time timestamp_ntz, user_id bigint,"
        " device_id bigint, event_type string, page_path string, amount decimal(12,2),"
        " latency_ms int, props string"
    ),
    "intake_lines": "line_id bigint, file_name string, received_at timestamp_ntz, raw_line string",
    "user_profiles": f"user_id bigint, {_PROFILE_FIELDS}, updated_at timestamp_ntz",
    "profile_updates": (
        "update_id bigint, user_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz,"
        f" change_kind string, {_PROFILE_FIELDS}"
    ),
    "service_plans": "plan_id bigint, plan_name string, tier string, monthly_fee decimal(12,2)",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,"
        " p_retailprice double"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,"
        " o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,"
        " l_quantity double, l_extendedprice double, l_discount double, l_tax double,"
        " l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
