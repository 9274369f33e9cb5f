"""Generate dirty copies of the sample tables. All data quality issues here are synthetic.

Every table gets a hot key covering about a third of its rows, nulls in nullable columns,
duplicate rows, edge-case strings and numbers, and a shuffled row order.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    'a|b,"c"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
]
EDGE_CASE_STRINGS += ["\U0001f701", "ｚ", "a||b", "#"]
EDGE_CASE_NUMBERS = [0.0, -0.0, -1.5, float("nan"), float("inf")]
EDGE_CASE_BODIES = ["", "[]", "null", "7", "{}"]
EDGE_CASE_BODIES += [
    '{"sessions":null}',
    '{"sessions":{}}',
    '{"sessions":[]} x',
    '{"districts":[]}',
]
EDGE_CASE_BODIES += ['{"sessions":[]},"ttl":24', '{"sessions":[7,"x",[],null]}']
# The first two fall on DST transitions in New York: one is nonexistent, the other ambiguous.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 9, 1),
    datetime(2024, 3, 1),
]

NON_NULL_COLUMNS = {
    "line_id",
    "dump_date",
    "load_date",
    "call_id",
    "endpoint",
    "fetched_at",
    "watch_id",
    "started_at",
}
NON_NULL_COLUMNS |= {
    "file_name",
    "line",
    "l_orderkey",
    "o_orderkey",
    "c_custkey",
    "p_partkey",
    "s_suppkey",
}


def write_dirty_tables(source_dir, target_dir, seed=7):
    for name, (skew_fn, duplicate_fn) in TABLE_MUTATORS.items():
        chance = random.Random(f"{seed}{name}")
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        rows = source_table.to_pylist()
        if "call_id" in source_table.column_names:
            # Rows sharing a call_id must be identical, so deduplicate now and add duplicates after corruption.
            rows = list({row["call_id"]: row for row in rows}.values())
        if skew_fn:
            for number, row in enumerate(chance.sample(rows, len(rows) // 3)):
                row.update(skew_fn(chance, number, row, rows))
        for row in rows:
            _corrupt_row(chance, row, source_table.schema)
        if duplicate_fn:
            rows += [
                duplicate_fn(chance, row, rows)
                for row in chance.sample(rows, len(rows) // 10)
            ]
        chance.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{name}.parquet",
        )


def _corrupt_row(chance, row, schema):
    for field in schema:
        # A null sale_id leaves the Hold output empty, so only inject one into some dumps.
        is_exempt = field.name == "sale_id" and row["dump_date"].day % 4 != 2
        if field.name in NON_NULL_COLUMNS or is_exempt or chance.random() > 0.04:
            continue
        edge_cases = {
            pa.string(): EDGE_CASE_STRINGS,
            pa.float64(): EDGE_CASE_NUMBERS,
            pa.timestamp("us"): EDGE_CASE_TIMESTAMPS,
        }
        choices = (
            EDGE_CASE_BODIES
            if field.name == "body"
            else edge_cases.get(field.type, [None])
        )
        row[field.name] = chance.choice(choices) if chance.random() < 0.3 else None


def _copy_row(chance, row, rows):
    return dict(row)


def _make_resent_sale(chance, row, rows):
    dump_date = chance.choice(rows)["dump_date"] if row["sale_id"] else row["dump_date"]
    null_columns = chance.sample(
        ["quantity_sold", "vendor_id", "sale_amount"], chance.randrange(3)
    )
    return (
        row
        | {"line_id": -row["line_id"], "dump_date": dump_date}
        | dict.fromkeys(null_columns)
    )


def _skew_sale(chance, number, row, rows):
    hot_keys = {"product_id": "P00000001", "vendor_id": "V0000001"}
    if number < 200:
        return hot_keys | {
            "sale_id": f"tangled-{number % 25}",
            chance.choice(["quantity_sold", "vendor_id"]): None,
        }
    return hot_keys


def _random_timestamp(chance):
    return datetime(2024, 2, 20) + timedelta(minutes=chance.randrange(20_000))


def _skew_product(chance, number, row, rows):
    return {
        "product_id": "P00000300",
        "product_updated_date": _random_timestamp(chance),
    }


def _skew_vendor(chance, number, row, rows):
    if number % 3 == 0:
        address_update = {
            "vendor_add_city": chance.choice("AB"),
            "vendor_updated_date": _random_timestamp(chance),
        }
        return rows[0] | address_update | {"vendor_id": "V0000150"}
    name_chars = list(
        chance.choice(
            [
                "Ab",
                "Mill Lane Traders",
                "Northern Wholesale Provisions Ltd",
                "Long " * 15,
            ]
        )
    )
    for _ in range(chance.randrange(5)):
        index = chance.randrange(len(name_chars) + 1)
        name_chars[index : index + chance.randrange(2)] = chance.choice(
            ["", "x", "é", "\U0001f701"]
        )
    return {
        "vendor_name": "".join(name_chars),
        "vendor_add_country": "Crowdia",
        "vendor_add_zip": 1,
    }


def _skew_opportunity(chance, number, row, rows):
    return {
        "sls_oppty_src_oppty_sht_uid": "OP-HOT",
        "geo_nm": "Eastmere",
        "othr_party_site_instnc_id": "42",
    } | ({"oppty_close_cldr_dt": datetime(2024, 5, 1).date()} if number % 8 else {})


def _skew_extract_row(chance, number, row, rows):
    if number < 4:
        return _skew_opportunity(chance, number, row, rows)
    return {
        "sls_tty_id": f"deep-{number}",
        "top_prnt_sls_tty_id": f"deep-{number - 1 if number != 100 else 120}",
    }


def _skew_customer(chance, number, row, rows):
    return {
        "id": 42,
        "job": chance.choice(["clerk", "florist"]),
        "address": "1 Main Street",
    }


def _skew_customer_load(chance, number, row, rows):
    load_dates = sorted({record["load_date"] for record in rows})
    return _skew_customer(chance, number, row, rows) | {
        "load_date": load_dates[min(number, 3)]
    }


def _skew_poll(chance, number, row, rows):
    if row["endpoint"] != "sessions":
        return {}
    fetched_at = datetime(2024, 2, 29, 12) + timedelta(
        seconds=chance.randrange(1200) / 2
    )
    return {"district_id": "1", "query_date": "01-03-24", "fetched_at": fetched_at}


def _skew_watch(chance, number, row, rows):
    locations = [(record["state_name"], record["district_name"]) for record in rows]
    state, district = max(locations[:50], key=locations.count)
    start, stop = (
        datetime(2024, 2, 29, 12) + timedelta(seconds=chance.randrange(600))
        for _ in range(2)
    )
    return {
        "state_name": state,
        "district_name": district,
        "started_at": start,
        "stopped_at": stop,
    }


def _skew_title_call(chance, number, row, rows):
    if row["request_id"] is not None:
        return {
            "request_id": max(1, number % 5 - 1),
            "title": chance.choice(rows)["title"],
        }
    if number % 4:
        return {}
    values = [
        "85%",
        "8%5",
        "7.5/10",
        "3/0",
        "12.5%",
        "9" * 10 + "%",
        "N/A",
        "",
        "40\n",
        None,
    ]
    sources = ["Rotten Tomatoes", "Poll", None]
    self_reference = {"Name": row["title"]}
    ratings = [
        {"Source": chance.choice(sources), "Value": chance.choice(values)}
        for _ in range(3)
    ]
    results = [
        chance.choice(
            [{"Name": chance.choice(rows)["title"]}, self_reference, {}, None]
        )
        for _ in range(7)
    ]
    return {"body": json.dumps({"Ratings": ratings, "Similar": {"Results": results}})}


def _skew_order_line(chance, number, row, rows):
    if row["line"].startswith("order_no"):
        return {}
    name = chance.choice(['"Ames, ""Bo"""', ' "Padded, Quoted" ', '""', "Plain"])
    quantity = chance.choice(
        ["1", "007", "999999999", "1000000000", "+3", " 4", "٣"] + ["2"] * 20
    )
    price = chance.choice(
        ["1.", ".5", "1.234", "999999999.99", "0", '"3.5"'] + ["2.50"] * 20
    )
    order_date = chance.choice(
        ["2023-02-29", "2024-2-1", "2024-02-29"] + ["2023-07-04"] * 20
    )
    order_no = f"big{max(0, number % 5 - 2)}"
    return {
        "line": f"{order_no},{number % 600 + 1},{order_date},c1,{name},Town,A{chance.randrange(250):06d},,{quantity},{price}"
    }


TABLE_MUTATORS = {
    "sales_landing": (_skew_sale, _make_resent_sale),
    "product_master": (_skew_product, _copy_row),
    "vendor_master": (_skew_vendor, _copy_row),
    "usd_rates": (None, _copy_row),
    "oppty_source": (_skew_extract_row, _copy_row),
    "oppty_target": (_skew_opportunity, _copy_row),
    "customer_source": (_skew_customer_load, _copy_row),
    "customer_target": (_skew_customer, _copy_row),
    "slot_calls": (_skew_poll, _copy_row),
    "slot_watches": (_skew_watch, None),
    "slot_states": (None, None),
    "title_calls": (_skew_title_call, _copy_row),
    "order_file_lines": (
        _skew_order_line,
        lambda chance, row, rows: row | {"line_id": row["line_id"] + 10**15},
    ),
    "lineitem": (
        lambda chance, number, row, rows: {"l_orderkey": 1 - number % 2 * 2},
        _copy_row,
    ),
    "orders": (
        lambda chance, number, row, rows: {"o_custkey": 1 - number % 2 * 2},
        None,
    ),
    "customer": (None, None),
    "part": (None, None),
    "supplier": (None, None),
}
