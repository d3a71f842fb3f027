"""Test the CSV-to-features pipeline on six synthetic purchases against hand-computed results."""

import pytest

from riskloom.operators.rates import top_countries_by_fraud_rate
from riskloom.plans import countries, preparation

# The last purchase is duplicated. The first IP address equals the lower bound of a range.
PURCHASES_CSV = """\
user_id,signup_time,purchase_time,purchase_value,device_id,ip_address,source,browser,sex,age,class
7,2024-06-01 22:30:00,2024-06-01 23:00:00,20,tablet,20.0.0.0,Ads,Kite,F,30,1
7,2024-06-01 22:30:00,2024-06-03 04:30:00,40,phone,20.0.1.7,Mail,Kite,F,30,0
8,2024-06-04 09:00:00,2024-06-04 08:15:00,,phone,335544330.5,Ads,Moth,M,50,0
,never,2024-06-05 12:00:00,60,phone,25.0.0.1,Ads,Kite,M,50,0
9,2024-06-01 00:00:00,2024-06-31 00:00:00,40,kiosk,hidden,Mail,Kite,F,40,1
9,2024-06-01 00:00:00,2024-06-31 00:00:00,40,kiosk,hidden,Mail,Kite,F,40,1
"""

# 30.0.0.0/24, 20.0.0.0/16, its subnet 20.0.1.0/24, and 10.0.0.0/24.
IP_RANGES_CSV = """\
lower_bound_ip_address,upper_bound_ip_address,country
503316480.0,503316735,Drusia
335544320.0,335609855,Borduria
335544576.0,335544831,Carpania
167772160.0,167772415,Arland
"""


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("shop")
    (input_dir / "purchases.csv").write_text(PURCHASES_CSV)
    (input_dir / "ip_ranges.csv").write_text(IP_RANGES_CSV)
    return str(input_dir)


def test_features_and_country_ranking(spark, shop):
    features_df = preparation.engineer_features(spark, shop)
    # Country, hour, weekday, hours since signup, user and device transaction counts, class.
    assert [row[8:] for row in sorted(features_df.collect())] == [
        ("Borduria", 23, 5, 0.5, 2, 1, 1),
        ("Carpania", 4, 0, 30.0, 2, 3, 0),
        ("Borduria", 8, 1, -0.75, 1, 3, 0),
        ("Unknown", 12, 2, None, None, 3, 0),
        ("Unknown", None, None, None, 1, 1, 1),
    ]
    ranking = top_countries_by_fraud_rate(features_df, min_rows=2).collect()
    assert sorted(ranking) == [(1, "Borduria", 2, 1, 0.5), (2, "Unknown", 2, 1, 0.5)]


def test_asof_join_assigns_country_to_every_ip_address(spark, shop):
    rows = sorted(countries.geo_asof_join(spark, shop).collect())
    expected = ["Arland", "Carpania", "Drusia", "Carpania", "Drusia"]
    assert [row.country for row in rows] == expected


def test_scaled_features_and_one_hot_indices(spark, shop):
    rows = sorted(preparation.prepare_ecommerce(spark, shop).collect())
    values = [row.purchase_value for row in rows]
    assert values == pytest.approx([-(2**0.5), 0.0, None, 2**0.5, 0.0])
    # One-hot indices of Mail, Moth, M, Carpania and Unknown, followed by the vector size.
    assert [row[8:13] for row in rows] == [
        (None, None, None, None, 12),
        (7, None, None, 10, 12),
        (None, 8, 9, None, 12),
        (None, None, 9, 11, 12),
        (7, None, None, 11, 12),
    ]
