"""A reference implementation of the landing rules using Python's ``csv`` module, plus malformed test files."""

import csv
import io
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tillstar.sources.declared import SOURCES

_LINE_HEADER = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value"
_REVIEW_HEADER = (
    "review_id,order_id,review_score,review_comment_title,review_comment_message"
)

# All of this test data is synthetic, and much of it is deliberately malformed.
EDGE_CASE_FILES = {
    "raw/order_items.csv": "\n".join(
        [
            _LINE_HEADER,
            "o1,1,p1,s1,2023-03-12 02:30:00,10.5,0",
            "o1,1,p1,s1,2023-03-12 02:30:00,10.5,0",
            "o1,+02, p1 ,,,-0.50,9999999999999999.99",
            'o2,9223372036854775807,"","s,1",,"1.00",',
            "o2,9223372036854775808,p,s,,1,1",
            "o3,1,p,s,2023-02-30 08:00:00,1,1",
            "o3,2,p,s,2023-01-01,1,1",
            "o3,3,p,s,2023-01-01 24:00:00,1,1",
            "o3,4,p,s,0000-01-01 00:00:00,1,1",
            "o4,1,p,s,,1.005,1",
            "o4,2,p,s,,1e2,.5",
            'o4,3,p,s,,"12,50",10000000000000000',
            'o4, 4,p,s,,"1\n",١',
            ",1,p,s,,1,1",
            "o5,,p,s,,1,1",
            "",
            "o6,1,p",
            'o6,2,"p\nq",s,,1,1,stray',
            "o6,3,p,s,,1,1,",
            ",,,,,,",
            "o7",
        ]
    ),
    "raw/a b+c/Order_Items.csv.csv": '﻿\r\n"PRICE","Order_Id",channel,order_item_id\r\n\r\n5,o8,web,1\r\n',
    "raw/b/order_items.csv": _LINE_HEADER,
    "raw/order_reviews.csv": "\n".join(
        [
            _REVIEW_HEADER,
            'r1,o1,5,"say ""hi""","one, two\n\nthree\\"',
            'r2,o1,2.5,  ,"\U0001f4e6 ' + 'long, ""text""\n' * 4000 + '"',
            'r3,o2,2147483648,"""",back\\slash',
            '#r4,o2,-1,",",""',
        ]
    ),
    "raw/orders.csv": "order_id,customer_id,order_approved_at\no1,c1,2023-03-12 02:30:00\no1,c2,n/a\n,c3,\n",
    "raw/customers.csv": "customer_id,customer_unique_id,customer_zip_code_prefix\nc1,u1,01310\nc2,,\n",
    "raw/sellers.csv": "seller_state,seller_id,seller_zip_code_prefix,seller_city\nVQ,s1,01000,ralu\n",
    "raw/products.csv": "product_id,product_category_name\np1,sinos\np2,\np3,pc_gamer\n",
    "raw/product_category_name_translation.csv": "product_category_name,product_category_name_english\nsinos,bells",
    "raw/order_payments.csv": "order_id,payment_sequential,payment_type,payment_installments,payment_value\n",
    "raw/x/gift cards.csv": "Card No.,active,until,at,worth,note,mixed\n"
    "3000000000,TRUE,2023-01-31,2023-01-31 10:00:00,1,,2023-01-31\n"
    "007,false,,,2.50,,2023-01-31 10:00:00\n",
    "raw/y/gift cards.csv": "worth,huge\n3,99999999999999999999\n",
    "raw/orders.CSV": "order_id\nignored\n",
    "raw/orders.csv.tmp": "order_id\nignored\n",
    "archive/raw/orders.csv": "order_id\nignored\n",
    "raw/aborted/orders.csv": "",
    "raw/blank/orders.csv": "﻿\r\n\n",
    "raw/nothing.csv": "",
    "raw/.csv": 'a\n1\n""\n \n',
    "raw/crlf/order_reviews.csv": f'{_REVIEW_HEADER}\r\nr5,o3,1,,"a\r\nb"\r\nr6,o3,1,,mixed ends\n',
    "raw/crlf header/order_reviews.csv": "review_id,review_score\r\nr7,1\nr8,2\nr9,3\n",
    "raw/crlf records/order_reviews.csv": "review_id,review_score\nr10,1\r\nreview_id,review_score\nr11,2\r\n",
    "raw/[spaces]/order_reviews.csv": 'review_id,review_score\n   \n"r\r12",1\n5" nail,2\nreview_id,review_score\n',
    "raw/_late/order_reviews.csv": "review_id\nr13\n",
    "raw/day=1/.retry/orders.csv": "order_id\no9\n",
    "raw/_notes.csv": '\n"two\nlines",B\n1,2\n',
}
CLEAN_FILES = {
    f"raw/{source.name}.csv": f"{source.key[0]}\nid\n" for source in SOURCES
} | {"raw/customers.csv": "customer_id,customer_unique_id\nc1,u1\n"}


def read_landed_files(folder: str, table_name: str = "landing_files") -> dict[str, str]:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table["path"].to_pylist(), table["content"].to_pylist()))


def parse_source_files(
    files: Mapping[str, str],
) -> Iterator[tuple[str, str, list[str] | None, list[list[str]]]]:
    """Yield the path, table name, header and data records of each source file."""
    for path, content in files.items():
        if path.startswith("raw/") and path.endswith(".csv"):
            records = [
                record
                for record in csv.reader(
                    io.StringIO(content.removeprefix("﻿"), newline="")
                )
                if record
            ]
            header = [name.lower() for name in records[0]] if records else None
            yield path, path.rpartition("/")[2].replace(
                ".csv", ""
            ).upper(), header, records[1:]


def parse(text: str | None, data_type: str):
    """Parse ``text`` as the Spark type named ``data_type``, returning None if it is empty or invalid."""
    if not text or data_type == "string":
        return text or None
    if data_type in ("int", "bigint"):
        limit = 2**31 if data_type == "int" else 2**63
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit
            else None
        )
    if data_type == "decimal(18,2)":
        return (
            Decimal(text)
            if re.fullmatch(r"[+-]?0*[0-9]{1,16}(\.[0-9]{1,2})?", text)
            else None
        )
    if data_type == "double":
        return float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    value = (
        timestamp.date()
        if data_type == "date"
        else timestamp.replace(microsecond=0, tzinfo=None)
    )
    return value if str(value) == text else None


def parse_record(header: list[str], record: list[str], schema: StructType) -> tuple:
    raw_values = dict(zip(header, record))
    return tuple(
        parse(raw_values.get(field.name), field.dataType.simpleString())
        for field in schema
    )


def parse_table(
    files: Mapping[str, str], table_name: str, schema: StructType
) -> list[tuple]:
    """Return the file path and typed values of every data record in the given table."""
    return [
        (path, *parse_record(header, record, schema))
        for path, name, header, records in parse_source_files(files)
        if name == table_name
        for record in records
    ]
