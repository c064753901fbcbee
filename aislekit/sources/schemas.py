"""Declared schemas of the chain's feeds.

Every reader uses one of these fixed schemas instead of inferring types, so a
malformed file fails at the scan rather than producing silently different
types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE = {"BIGINT": T.LongType(), "LONG": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
           "DATE": T.DateType(), "BOOLEAN": T.BooleanType(), "DOUBLE": T.DoubleType(),
           "TIMESTAMP_NTZ": T.TimestampNTZType(), "TIMESTAMP": T.TimestampType()}


def _type(name: str) -> T.DataType:
    name = name.strip().upper()
    if name.startswith("DECIMAL("):
        precision, scale = name[len("DECIMAL("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[name]


def _split_fields(ddl: str) -> list[str]:
    """Split ``"a INT, b DECIMAL(10,2)"`` on commas outside parentheses."""
    parts, depth, current = [], 0, []
    for ch in ddl:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(current))
            current = []
        else:
            current.append(ch)
    parts.append("".join(current))
    return [p.strip() for p in parts if p.strip()]


def _schema(ddl: str) -> T.StructType:
    """Build a schema from ``"name TYPE, ..."`` without needing a session."""
    fields = []
    for part in _split_fields(ddl):
        name, type_name = part.split(" ", 1)
        fields.append(T.StructField(name, _type(type_name), True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "stores": _schema(
        "store_id BIGINT, region STRING, neighbourhood STRING, pop_density INT, store_size STRING, "
        "parking_space STRING, zip_code INT, category STRING"),
    "staff_roles": _schema(
        "department STRING, role STRING, headcount INT, hourly_rate DECIMAL(10,2)"),
    "employees": _schema(
        "emp_id BIGINT, store_id BIGINT, name STRING, age INT, gender STRING, ph_num STRING, email STRING, "
        "address STRING, department STRING, role STRING, hourly_rate DECIMAL(10,2)"),
    "products": _schema(
        "product_id BIGINT, store_id BIGINT, category STRING, subcategory STRING, product_name STRING, "
        "variant STRING, cost_price DECIMAL(10,2), shelf_life STRING, rating DECIMAL(3,1)"),
    "pricing_rules": _schema(
        "subcategory STRING, markup_rate DECIMAL(5,2), promo_eligible BOOLEAN, holiday_eligible BOOLEAN"),
    "vendor_offers": _schema(
        "offer_id BIGINT, vendor_code STRING, vendor_name STRING, delivery_fee DECIMAL(10,2), "
        "subcategory STRING, rebate DECIMAL(4,2)"),
    "holiday_rules": _schema(
        "rule_id INT, holiday_name STRING, month INT, day INT, lead_days INT"),
    "promo_windows": _schema("window_id BIGINT, start_date DATE, length_days INT"),
    "customers": _schema(
        "customer_id BIGINT, name STRING, age INT, gender STRING, phone_number STRING, email STRING, "
        "address STRING, recurring STRING, membership INT"),
    "order_lines": _schema(
        "line_order_id BIGINT, order_id BIGINT, customer_id BIGINT, product_id BIGINT, store_id BIGINT, "
        "cashier_id BIGINT, order_datetime TIMESTAMP_NTZ, quantity INT, final_price DECIMAL(10,2), "
        "return_time TIMESTAMP_NTZ, money_return BOOLEAN, received_at TIMESTAMP_NTZ"),
    "carts": _schema(
        "cart_id BIGINT, date DATE, income INT, family_size INT, store_location STRING, discount_flag INT, "
        "holiday STRING, cart_size INT"),
}

# Character limits of the text columns in the chain's relational schema
# (VARCHAR(n) in the database the loaded tables feed).
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "stores": {"region": 7, "neighbourhood": 15, "store_size": 6, "parking_space": 12},
    "employees": {"name": 35, "gender": 6, "ph_num": 16, "email": 75, "address": 100,
                  "department": 16, "role": 24},
    "products": {"category": 24, "subcategory": 28, "product_name": 60, "variant": 59},
    "customers": {"name": 50, "gender": 6, "phone_number": 16, "email": 75, "address": 100,
                  "recurring": 30},
}

# Primary key (first column) and store references checked at load time.
PRIMARY_KEYS: dict[str, str] = {
    "stores": "store_id",
    "employees": "emp_id",
    "products": "product_id",
    "customers": "customer_id",
}

FACT_COLUMNS = [f.name for f in SCHEMAS["order_lines"].fields]
