import random
import tracemalloc
from collections import Counter
from itertools import combinations
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyarrow.dataset import dataset
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tests.compare import assert_matches_sql, assert_same_rows
from tests.shops import make_line, create_cleaned_lines_df, write_shop_tables
from tillbook.operators import baskets, cooccurrence, stripes
from tillbook.operators.components import find_connected_components
from tillbook.operators.cooccurrence import Baskets
from tillbook.plans.products import PRODUCT_FAMILIES_SQL, PRODUCT_PAIR_AFFINITY_SQL


def make_basket_lines(basket_items):
    return [
        make_line(invoice_no=str(basket_id), stock_code=f"P{product}")
        for basket_id, products in enumerate(basket_items)
        for product in products
    ]


@pytest.fixture(scope="module")
def rows():
    """Build small baskets of consecutive products and large overlapping ones that add new pairs."""
    rng = random.Random(2)
    small_baskets = [
        range(n, n + rng.randint(1, 3)) for n in rng.choices(range(90), k=150)
    ]
    large_baskets = [[*rng.sample(range(70, 120), 25), 0] for _ in range(5)]
    return make_basket_lines(
        [*small_baskets, *large_baskets, *[[0]] * 60, *[[100]] * 25, range(200)]
    )


@pytest.mark.parametrize("ordinary_size", [0, 2, 30])
def test_pair_affinity_is_independent_of_bulk_threshold(
    spark, rows, tmp_path, ordinary_size
):
    actual = baskets.compute_pair_affinity(
        Baskets.of(create_cleaned_lines_df(spark, rows), ordinary_size)
    )
    assert_matches_sql(
        actual,
        PRODUCT_PAIR_AFFINITY_SQL,
        write_shop_tables(tmp_path, invoice_lines=rows),
    )


@pytest.mark.parametrize("ordinary_size", [0, 3])
def test_product_families_are_independent_of_bulk_threshold(
    spark, rows, tmp_path, ordinary_size
):
    actual = baskets.find_product_families(
        Baskets.of(create_cleaned_lines_df(spark, rows), ordinary_size)
    )
    assert_matches_sql(
        actual, PRODUCT_FAMILIES_SQL, write_shop_tables(tmp_path, invoice_lines=rows)
    )


@pytest.mark.parametrize(("batch_rows", "tile_products"), [(1, 1_000), (7, 60)])
def test_pair_affinity_is_independent_of_batch_block_and_tile_size(
    spark, rows, tmp_path, monkeypatch, batch_rows, tile_products
):
    monkeypatch.setattr(stripes, "BLOCK_ITEMS", 50)
    monkeypatch.setattr(stripes, "SLICE_CELLS", 40)
    monkeypatch.setattr(cooccurrence, "TILE_PRODUCTS", tile_products)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    actual = baskets.compute_pair_affinity(
        Baskets.of(create_cleaned_lines_df(session, rows), 100)
    )
    assert_matches_sql(
        actual,
        PRODUCT_PAIR_AFFINITY_SQL,
        write_shop_tables(tmp_path, invoice_lines=rows),
    )


def test_long_stripes_are_merged_in_slices_to_bound_memory(monkeypatch):
    monkeypatch.setattr(stripes, "SLICE_CELLS", 5_000)
    partners = [f"P{number:04}" for number in range(1_000)]
    stripe = {
        "tile": 0,
        "partners": partners,
        "counts": [1] * 1_000,
        "needed": 1,
        "slack": 0,
    }
    batch = pa.RecordBatch.from_pylist(
        [{"stock_code": c} | stripe for c in "A" * 333 + "B" * 167]
    )
    tracemalloc.start()
    try:
        merged = pa.Table.from_batches(stripes.merge_stripes(iter([batch]), k=1))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert list(zip(*merged.to_pydict().values())) == [
        ("A", "P0000", 333),
        ("B", "P0000", 167),
    ]
    assert peak_bytes < batch.nbytes / 4


def test_partners_are_limited_by_top_k_and_min_count(spark):
    dense_baskets = Baskets.of(
        create_cleaned_lines_df(spark, make_basket_lines([range(300)] * 2))
    )
    assert dense_baskets.partners(lit(1), k=10).count() == 300 * 10
    assert dense_baskets.partners(lit(3)).isEmpty()


def test_full_catalogue_baskets_avoid_pair_explosion(spark):
    num_products = 40_000
    lines = spark.range(3 * num_products).selectExpr(
        "string(id % 3) AS invoice_no", "lpad(id DIV 3, 5, '0') AS stock_code"
    )
    catalogue_baskets = Baskets.of(lines)
    partners = baskets.compute_pair_affinity(catalogue_baskets)
    stats = partners.agg(count("*"), F.max("partner"), F.min("baskets")).first()
    assert stats == (10 * num_products, "00010", 3)
    families = (
        baskets.find_product_families(catalogue_baskets)
        .select("family", "family_size")
        .distinct()
    )
    assert families.collect() == [("00000", num_products)]


def test_distinct_bulk_baskets_materialize_few_rows(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    num_products = 600
    row_counts = []
    rows = make_basket_lines(
        rng.sample(range(num_products), num_products // 2) for _ in range(16)
    )
    data_dir = write_shop_tables(tmp_path, invoice_lines=rows)
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(dataset(urlparse(path).path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    bulk_baskets = Baskets.of(create_cleaned_lines_df(spark, rows), ordinary_size=100)
    assert_matches_sql(
        baskets.compute_pair_affinity(bulk_baskets), PRODUCT_PAIR_AFFINITY_SQL, data_dir
    )
    assert_matches_sql(
        baskets.find_product_families(bulk_baskets), PRODUCT_FAMILIES_SQL, data_dir
    )
    assert bulk_baskets.cohorts.select("cohort").distinct().count() > 0.9 * num_products
    assert max(row_counts) <= 11 * num_products


@pytest.mark.parametrize("ordinary_size", [4, cooccurrence.ORDINARY_BASKET])
def test_frequent_itemsets_match_brute_force(spark, ordinary_size):
    rng = random.Random(4)
    basket_items = [rng.sample(range(9), rng.randint(1, 8)) for _ in range(60)]
    counts = Counter(
        subset
        for products in basket_items
        for size in range(2, len(products) + 1)
        for subset in combinations(sorted(f"P{product}" for product in products), size)
    )
    expected = [
        ("|".join(codes), len(codes), n) for codes, n in counts.items() if n >= 5
    ]
    assert max(size for _, size, _ in expected) >= 5
    lines = create_cleaned_lines_df(spark, make_basket_lines(basket_items) * 2)
    actual = baskets.find_frequent_itemsets(Baskets.of(lines, ordinary_size))
    assert_same_rows(actual.collect(), expected)


def test_support_denominator_includes_single_product_baskets(spark):
    basket_items = [*[[1, 2]] * 6, *[[3, 4]] * 5, *[[9]] * 2_490]
    actual = baskets.find_frequent_itemsets(
        Baskets.of(create_cleaned_lines_df(spark, make_basket_lines(basket_items)))
    )
    assert actual.collect() == [("P1|P2", 2, 6)]


def test_connected_components_handles_long_chains_across_partitions(spark):
    nodes = random.Random(6).sample(range(600), 600)
    chains = [nodes[:400], nodes[400:598], nodes[598:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [(700, 700)]
    roots = find_connected_components(
        spark.createDataFrame(edges, "a long, b long").repartition(8)
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(roots.collect(), expected)
