from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    get_dataset_path,
    write_raw_tables,
)
from tillstar.quality.cities import city_spelling_cleanup

# Synthetic cases: city, state, zip prefix and row count, then the expected city, state and correction type.
SPELLING_CASES = [
    ("são ralu", "VQ", "01099", 40, "são ralu", "VQ", "none"),
    ("SÃO  RALU ", "vq", "1050", 2, "são ralu", "VQ", "format"),
    ("são ralu", "VQ", "01050", 2, "são ralu", "VQ", "format"),
    ("sao ralu / vq", "VQ", "01050", 2, "são ralu", "VQ", "format"),
    ("Sao Ralu, VQ", None, "01050", 1, "são ralu", "VQ", "format"),
    ("são rlu", "VQ", "01101", 3, "são ralu", "VQ", "typo"),
    ("são rlau", "VQ", "01050", 1, "são ralu", "VQ", "typo"),
    ("são ralo", "VQ", "29000", 1, "são ralo", "VQ", "none"),
    ("são rali", "VQ", "01120", 30, "são rali", "VQ", "none"),
    ("são ralu", "KR", "45000", 5, "são ralu", "KR", "none"),
    ("dara-sul", "ZL", "38810", 4, "dara-sul", "ZL", "none"),
    ("dara", "sul-ZL", "38810", 1, "dara-sul", "ZL", "format"),
    ("dara", "ZL", "38810", 9, "dara", "ZL", "none"),
    ("nowhere", None, None, 1, "nowhere", None, "none"),
]


def test_merges_spelling_variants_but_not_distinct_cities_with_similar_names(
    spark, tmp_path
):
    customers = [
        dict(
            customer_id=f"{case_index}-{row_index}",
            customer_city=city,
            customer_state=state,
            customer_zip_code_prefix=zip_prefix,
        )
        for case_index, (city, state, zip_prefix, row_count, *_) in enumerate(
            SPELLING_CASES
        )
        for row_index in range(row_count)
    ]
    mapping_df = city_spelling_cleanup(
        spark, write_raw_tables(tmp_path, customers=customers)
    )
    assert_rows_equal(
        mapping_df,
        [
            (city, state, *expected, row_count, 0)
            for city, state, _, row_count, *expected in SPELLING_CASES
        ],
    )


def test_every_spelling_is_mapped_once(spark, odd_shop):
    spellings = connect_duckdb(odd_shop).sql(
        "SELECT customer_city, customer_state FROM raw_customers WHERE customer_city IS NOT NULL "
        "UNION SELECT seller_city, seller_state FROM raw_sellers WHERE seller_city IS NOT NULL"
    )
    mapping_df = city_spelling_cleanup(spark, odd_shop).dropna(subset="clean_city")
    assert_rows_equal(mapping_df.select("city", "state"), spellings.fetchall())


def test_cleaned_cities_are_consistent_per_zip_prefix(spark):
    conn = connect_duckdb(get_dataset_path("sf0.1"))
    conn.register(
        "mapping", city_spelling_cleanup(spark, get_dataset_path("sf0.1")).toArrow()
    )
    conn.execute("""CREATE VIEW cleaned AS
           SELECT customer_zip_code_prefix::INT AS zip, city, (clean_city, clean_state) AS clean
           FROM raw_customers JOIN mapping ON city = customer_city AND state IS NOT DISTINCT FROM customer_state
           WHERE zip IS NOT NULL""")
    conflicts_query = (
        "SELECT zip FROM cleaned GROUP BY zip HAVING count(DISTINCT {}) > 1"
    )
    conflicts_before, conflicts_after = (
        len(conn.sql(conflicts_query.format(column)).fetchall())
        for column in ("city", "clean")
    )
    assert conflicts_after <= conflicts_before / 100
    assert not conn.sql(
        "SELECT clean FROM cleaned GROUP BY clean HAVING max(zip) - min(zip) > 200"
    ).fetchall()
