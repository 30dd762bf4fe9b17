"""Enrichment of the extract with the six lookups, as left outer joins.

Semantics are those of a chain of SQL left joins in this order: retail-app
items on the sales item key, their employees on the client key, the
employees' stores on the store key, products on the product key, the legacy
commission id list on the sales item key, and commission periods on the SKU
with the creation date inside the period. NULL keys never match, no extract
row is lost and nothing is de-duplicated, so every extra match multiplies
rows.

The chain is not executed in written order. Left joins whose conditions
refer only to the extract and their own table commute, and the
item → employee → store chain re-associates, so :func:`enrich` plans:

1. the retail chain (app items ⟕ employees ⟕ stores) on its own, with the
   two fixed-size dimensions broadcast;
2. legacy ids pre-aggregated to one count per id, full-outer-joined to the
   chain: one right side keyed by item, so the extract is shuffled once for
   both item-keyed lookups, and the legacy multiplication is deferred;
3. products on the product key, then periods on the SKU with the date range
   as a residual condition, both with NULL keys spread;
   in all three fact joins, keys that a sample shows to be hot are salted;
4. the deferred legacy multiplication, after the last shuffle.

The extract therefore crosses the network three times at most (item, and product
and SKU where these are too large to broadcast) and carries no multiplied copy through any shuffle. The individual joins are
also exposed one by one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_mart.operators.joins import bounded_broadcast, hot_keys, left_join, within_rows

ITEM_KEY = "sales_item_key"

# Names under which each lookup's columns enter the enriched rows.
RETAIL_COLUMNS = ("app_item_key", "app_client_key", "employee_store_key", "store_key", "store_name")
PRODUCT_COLUMNS = (
    "matched_product_key",
    "commercial_cat",
    "commercial_sub_cat",
    "commercial_sub_sub_cat",
    "commercial_material",
)
PERIOD_COLUMNS = ("sub_sku", "sub_start_date", "sub_end_date")


def _app_items(app_items: DataFrame) -> DataFrame:
    return app_items.select(
        F.col("item_key").alias("app_item_key"), F.col("client_key").alias("app_client_key")
    )


def _employees(employees: DataFrame) -> DataFrame:
    return employees.select(
        F.col("client_key").alias("employee_client_key"),
        F.col("store_key").alias("employee_store_key"),
    )


def _stores(stores: DataFrame) -> DataFrame:
    return stores.select("store_key", "store_name")


def _product(product: DataFrame) -> DataFrame:
    return product.select(
        F.col("product_key").alias("matched_product_key"),
        "commercial_cat",
        "commercial_sub_cat",
        "commercial_sub_sub_cat",
        "commercial_material",
    )


def _periods(periods: DataFrame) -> DataFrame:
    # A period with a NULL bound or one that ends before it starts can never
    # contain a date; dropping it here only shrinks the join's right side.
    return periods.select(F.col("sku").alias("sub_sku"), "sub_start_date", "sub_end_date").where(
        F.col("sub_start_date") <= F.col("sub_end_date")
    )


def join_retail_items(df: DataFrame, app_items: DataFrame) -> DataFrame:
    """Items sold through the retail app: adds ``app_item_key`` and ``app_client_key``."""
    return left_join(df, _app_items(app_items), [(ITEM_KEY, "app_item_key")])


def join_employees(df: DataFrame, employees: DataFrame) -> DataFrame:
    """The selling employee's store, on the app item's nullable client key."""
    emp = bounded_broadcast(_employees(employees))
    out = left_join(df, emp, [("app_client_key", "employee_client_key")], spread_by=ITEM_KEY)
    return out.drop("employee_client_key")


def join_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """The store row of the employee's store key: adds ``store_key`` and ``store_name``."""
    st = bounded_broadcast(_stores(stores))
    return left_join(df, st, [("employee_store_key", "store_key")], spread_by=ITEM_KEY)


def join_product(
    df: DataFrame, product: DataFrame, key: str = "product_key", hot: Sequence | None = None
) -> DataFrame:
    """Category levels and material of the item's product; ``hot`` products are salted."""
    return left_join(df, _product(product), [(key, "matched_product_key")], spread_by=ITEM_KEY, hot=hot)


def join_legacy_lookup(df: DataFrame, legacy_ids: DataFrame) -> DataFrame:
    """The legacy commission id list on the sales item key: adds ``legacy_id``."""
    ids = legacy_ids.select(F.col("id").alias("legacy_id"))
    return left_join(df, ids, [(ITEM_KEY, "legacy_id")])


def join_effective_dated(
    df: DataFrame,
    periods: DataFrame,
    key: str = "sku",
    at: str = "item_created_at_dt",
    hot: Sequence | None = None,
) -> DataFrame:
    """Commission periods of the same SKU whose start and end enclose ``at``.

    An interval join, not an as-of join: overlapping periods give several
    rows, and an open (NULL) end never matches. The SKU is an equi-join key,
    so the range is only a residual test within one SKU; ``hot`` SKUs are salted.
    """
    inside = (F.col("sub_start_date") <= F.col(at)) & (F.col(at) <= F.col("sub_end_date"))
    return left_join(df, _periods(periods), [(key, "sub_sku")], inside, spread_by=ITEM_KEY, hot=hot)


def retail_store_chain(
    app_items: DataFrame, employees: DataFrame, stores: DataFrame
) -> DataFrame:
    """App items ⟕ employees ⟕ stores, one row per chain match, keyed by ``app_item_key``.

    Equal to applying the three joins to the extract one after the other,
    because the employee condition rejects rows without an app item.
    """
    store_rows = _stores(stores)
    emp_store = left_join(_employees(employees), store_rows, [("employee_store_key", "store_key")])
    # Both fixed-size sides are checked in one counting job before broadcasting.
    small_stores, small_emp_store = within_rows([store_rows, emp_store])
    if small_stores:
        emp_store = left_join(
            _employees(employees), F.broadcast(store_rows), [("employee_store_key", "store_key")]
        )
    items = _app_items(app_items)
    # Beyond the broadcast bound the join shuffles on the client key, where
    # one account (a shared till login) may have sold a large share of items.
    hot = [] if small_emp_store else hot_keys(items, ["app_client_key"])["app_client_key"]
    chain = left_join(
        items,
        F.broadcast(emp_store) if small_emp_store else emp_store,
        [("app_client_key", "employee_client_key")],
        spread_by="app_item_key",
        hot=hot,
    )
    return chain.select(*RETAIL_COLUMNS)


def join_retail_stores(df: DataFrame, chain: DataFrame) -> DataFrame:
    """The extract ⟕ :func:`retail_store_chain`: the first three joins as one."""
    return left_join(df, chain, [(ITEM_KEY, "app_item_key")])


def hot_lookup_items(app_items: DataFrame, legacy_ids: DataFrame) -> dict[str, list]:
    """Items that hold a notable share of the app items (``app``) or of the legacy ids (``legacy``), from one sample."""
    none = F.lit(None).cast("bigint")
    both = app_items.select(F.col("item_key").alias("app"), none.alias("legacy")).unionByName(
        legacy_ids.select(none.alias("app"), F.col("id").alias("legacy"))
    )
    return hot_keys(both, ["app", "legacy"])


def item_lookups(chain: DataFrame, legacy_ids: DataFrame, hot: Sequence = ()) -> DataFrame:
    """Everything keyed by the sales item, as one right side.

    Each row is a retail-chain match (or none) with ``legacy_matches``, the
    number of legacy ids equal to the item key. Pre-aggregating the id list
    combines duplicates map-side, and a single join on the item key then
    serves both lookups. The rows of ``hot`` items, all of which are in
    ``chain``, stay where they are and get their few counts by broadcast.
    """
    legacy = legacy_ids.groupBy(F.col("id").alias("legacy_key")).agg(
        F.count(F.lit(1)).alias("legacy_matches")
    )
    on = F.col("app_item_key") == F.col("legacy_key")
    if not hot:
        both = chain.join(legacy, on, "full")
    else:
        hot_row, hot_id = (F.coalesce(F.col(c).isin(list(hot)), F.lit(False)) for c in ("app_item_key", "legacy_key"))
        # No more rows than there are hot items.
        counts = F.broadcast(legacy.where(hot_id))
        both = chain.where(~hot_row).join(legacy.where(~hot_id), on, "full")
        both = both.unionByName(chain.where(hot_row).join(counts, on, "left"))
    return both.select(
        F.coalesce("app_item_key", "legacy_key").alias("lookup_item_key"),
        *RETAIL_COLUMNS,
        F.coalesce("legacy_matches", F.lit(0)).alias("legacy_matches"),
    )


# Copies generated from one array at most; larger multiplicities are made in blocks.
COPY_BLOCK = 10_000


def expand_legacy_matches(df: DataFrame, spread: bool = False) -> DataFrame:
    """One copy of each row per legacy match (at least one), with ``legacy_id``.

    Copies are generated in blocks of ``COPY_BLOCK``, so no single array
    grows with a key's multiplicity, however many ids repeat a key. With
    ``spread`` the blocks are dealt over all tasks first, which costs a shuffle
    and pays only where one item has very many copies.
    """
    copies = F.greatest(F.coalesce(F.col("legacy_matches"), F.lit(0)), F.lit(1))
    blocks = F.sequence(F.lit(0), F.ceil(copies / F.lit(COPY_BLOCK)).cast("bigint") - 1)
    in_block = F.least(F.lit(COPY_BLOCK), copies - F.col("__legacy_block") * COPY_BLOCK).cast("int")
    blocked = df.withColumn("__legacy_block", F.explode(blocks))
    if spread:
        blocked = blocked.repartition(ITEM_KEY, "__legacy_block")
    return (
        blocked.withColumn("__legacy_copy", F.explode(F.array_repeat(F.lit(True), in_block)))
        .withColumn(
            "legacy_id",
            F.when(F.col("legacy_matches") > 0, F.col(ITEM_KEY)).cast("bigint"),
        )
        .drop("__legacy_block", "__legacy_copy", "legacy_matches")
    )


FACT_JOIN_KEYS = (ITEM_KEY, "product_key", "sku")


def row_place(df: DataFrame) -> Column:
    """Tells the rows of one item apart, alike each time a task is repeated.

    The file and the place in it, where ``df`` comes from files; otherwise a
    hash of the row's values, which keeps exact copies together.
    """
    place = ["_metadata.file_path", "_metadata.row_index"]
    try:
        df.select(*place)
    except AnalysisException:
        return F.xxhash64(*df.columns)
    return F.xxhash64(*place)


def enrich(
    extract: DataFrame,
    app_items: DataFrame,
    employees: DataFrame,
    stores: DataFrame,
    product: DataFrame,
    legacy_ids: DataFrame,
    periods: DataFrame,
    hot: Mapping[str, Sequence] | None = None,
    lookups: DataFrame | None = None,
) -> DataFrame:
    """The extract with all six lookups joined, rows multiplied as the SQL chain would.

    Adds the retail columns (``app_item_key``, ``app_client_key``,
    ``employee_store_key``, ``store_key``, ``store_name``), the product columns
    (``matched_product_key`` and the four category and material columns),
    ``legacy_id`` and the matched period (``sub_sku``, ``sub_start_date``,
    ``sub_end_date``); NULL where nothing matched.

    ``hot`` gives, per fact join key (item, product, SKU), the values to salt;
    by default they are detected from a sample of a batch extract, and a
    streaming extract is joined without salting. Products and periods that are
    small enough are broadcast. ``lookups`` is the result of
    :func:`item_lookups`, if it was computed before.
    """
    small = dict(zip(FACT_JOIN_KEYS[1:], within_rows([_product(product), _periods(periods)])))
    if hot is None:
        shuffled = [key for key in FACT_JOIN_KEYS if not small.get(key)]
        hot = {} if extract.isStreaming else hot_keys(extract, shuffled)
    copied = False
    if lookups is None:
        hot_items = hot_lookup_items(app_items, legacy_ids)
        lookups = item_lookups(retail_store_chain(app_items, employees, stores), legacy_ids, hot_items["app"])
        copied = bool(hot_items["legacy"])
    spread_by = row_place(extract) if hot.get(ITEM_KEY) else ITEM_KEY
    df = left_join(
        extract, lookups, [(ITEM_KEY, "lookup_item_key")], spread_by=spread_by, hot=hot.get(ITEM_KEY)
    ).drop("lookup_item_key")
    df = join_product(df, F.broadcast(product) if small["product_key"] else product, hot=hot.get("product_key"))
    df = join_effective_dated(df, F.broadcast(periods) if small["sku"] else periods, hot=hot.get("sku"))
    return expand_legacy_matches(df, spread=copied)
