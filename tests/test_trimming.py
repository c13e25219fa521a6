from tests.compare import assert_matches_sql
from tests.shops import make_line, create_cleaned_lines_df, write_shop_tables
from tillbook.operators.trimming import compute_trimmed_order_value
from tillbook.plans.markets import TRIMMED_ORDER_VALUE_SQL

ORDER_VALUES = {
    "one order": [5],
    "on the fence": [1, 2, 3, 4, 7],
    "just over it": [1, 2, 3, 4, "7.0001"],
    "all but one tied": [3, 3, 3, 3, 3, 4],
    "peeled from both ends": [
        1,
        60,
        90,
        97,
        *range(100, 104),
        104,
        107,
        112,
        125,
        160,
        900,
        900,
    ],
}


def test_outliers_are_removed_until_none_remain(spread_spark, tmp_path):
    rows = [
        make_line(price=value, country=country, invoice_no=str(invoice_no))
        for country, values in ORDER_VALUES.items()
        for invoice_no, value in enumerate(values)
    ]
    result_df = compute_trimmed_order_value(create_cleaned_lines_df(spread_spark, rows))
    assert_matches_sql(
        result_df,
        TRIMMED_ORDER_VALUE_SQL,
        write_shop_tables(tmp_path, invoice_lines=rows),
    )
    rounds_by_country = dict(result_df.select("country", "rounds").collect())
    assert (rounds_by_country["on the fence"], rounds_by_country["just over it"]) == (
        0,
        1,
    )
    assert rounds_by_country["peeled from both ends"] > 1
