"""Schemas of the staged feeds and star schema tables, and the layers they belong to.

Staging enforces no constraints: any column may be null and any id may be duplicated or orphaned. The
only exception is ``feed_seq``, a row's unique position in its feed, which defines "first" and "last".
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(14, 2)
TOTAL = DecimalType(24, 2)
DISCOUNT = DecimalType(5, 2)
MARGIN = DecimalType(18, 2)
RENT = DecimalType(8, 2)


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


STG_SALES = build_schema(
    src_txn_id=BIGINT,
    sale_date=DATE,
    sale_time=TEXT,
    src_customer_id=BIGINT,
    src_product_id=BIGINT,
    src_store_id=BIGINT,
    promotion_name=TEXT,
    quantity=INT,
    unit_price=PRICE,
    discount_pct=DISCOUNT,
    gross_revenue=AMOUNT,
    standard_cost=AMOUNT,
    gross_profit=AMOUNT,
    payment_method=TEXT,
    channel=TEXT,
    return_flag=INT,
    etl_load_date=DATE,
)

STG_CUSTOMERS = build_schema(
    feed_seq=BIGINT,
    src_customer_id=BIGINT,
    full_name=TEXT,
    email=TEXT,
    phone=TEXT,
    dob=DATE,
    gender=TEXT,
    city=TEXT,
    state=TEXT,
    pincode=INT,
    registration_date=DATE,
    loyalty_tier=TEXT,
    annual_income_bracket=TEXT,
    is_active=INT,
    etl_load_date=DATE,
)

STG_PRODUCTS = build_schema(
    feed_seq=BIGINT,
    src_product_id=BIGINT,
    product_name=TEXT,
    category=TEXT,
    subcategory=TEXT,
    brand=TEXT,
    mrp=PRICE,
    standard_cost=PRICE,
    weight_kg=DecimalType(6, 2),
    is_perishable=INT,
    reorder_level=INT,
    supplier_code=TEXT,
    launch_date=DATE,
    is_active=INT,
    etl_load_date=DATE,
)

STG_STORES = build_schema(
    feed_seq=BIGINT,
    src_store_id=BIGINT,
    store_name=TEXT,
    store_format=TEXT,
    city=TEXT,
    state=TEXT,
    store_tier=TEXT,
    area_sqft=INT,
    opening_date=DATE,
    manager_name=TEXT,
    staff_count=INT,
    monthly_rent_lakh=RENT,
    has_parking=INT,
    is_active=INT,
    etl_load_date=DATE,
)

STG_PROMOTIONS = build_schema(
    feed_seq=BIGINT,
    promotion_name=TEXT,
    promotion_type=TEXT,
    discount_pct=DISCOUNT,
    channel=TEXT,
)

STG_TIER_CHANGES = build_schema(
    feed_seq=BIGINT,
    src_customer_id=BIGINT,
    loyalty_tier=TEXT,
    effective_date=DATE,
    etl_load_date=DATE,
)

POS_EXPORT_LINES = build_schema(line_id=BIGINT, file_name=TEXT, raw_line=BinaryType())

POS_FILE_ARRIVALS = build_schema(feed_seq=BIGINT, file_name=TEXT, arrival_date=DATE)

DIM_DATE = build_schema(
    date_key=INT,
    full_date=DATE,
    day_of_week=TEXT,
    day_of_week_num=INT,
    day_of_month=INT,
    day_of_year=INT,
    week_of_year=INT,
    month_num=INT,
    month_name=TEXT,
    month_short=TEXT,
    quarter=TEXT,
    quarter_num=INT,
    year=INT,
    year_month=TEXT,
    is_weekend=INT,
    is_month_start=INT,
    is_month_end=INT,
    fiscal_year=INT,
    fiscal_quarter=TEXT,
    season=TEXT,
    is_festival_month=INT,
)

DIM_CUSTOMER = build_schema(
    customer_key=BIGINT,
    customer_id=BIGINT,
    full_name=TEXT,
    gender=TEXT,
    age=INT,
    age_group=TEXT,
    city=TEXT,
    state=TEXT,
    pincode=INT,
    loyalty_tier=TEXT,
    income_bracket=TEXT,
    registration_year=INT,
    is_active=INT,
    scd_start_date=DATE,
    scd_end_date=DATE,
    is_current=INT,
)

DIM_PRODUCT = build_schema(
    product_key=BIGINT,
    product_id=BIGINT,
    product_name=TEXT,
    category=TEXT,
    subcategory=TEXT,
    brand=TEXT,
    mrp=PRICE,
    standard_cost=PRICE,
    standard_margin_pct=MARGIN,
    price_band=TEXT,
    is_perishable=INT,
    is_active=INT,
    launch_year=INT,
)

DIM_STORE = build_schema(
    store_key=BIGINT,
    store_id=BIGINT,
    store_name=TEXT,
    store_format=TEXT,
    city=TEXT,
    state=TEXT,
    store_tier=TEXT,
    region=TEXT,
    area_sqft=INT,
    opening_year=INT,
    staff_count=INT,
    monthly_rent_lakh=RENT,
    has_parking=INT,
    is_active=INT,
)

DIM_PROMOTION = build_schema(
    promotion_key=BIGINT,
    promotion_name=TEXT,
    promotion_type=TEXT,
    discount_pct=DISCOUNT,
    is_active_promo=INT,
    channel=TEXT,
)

FACT_SALES = build_schema(
    sales_key=BIGINT,
    date_key=INT,
    customer_key=BIGINT,
    product_key=BIGINT,
    store_key=BIGINT,
    promotion_key=BIGINT,
    sale_date=DATE,
    sale_time=TEXT,
    payment_method=TEXT,
    channel=TEXT,
    quantity=INT,
    unit_price=PRICE,
    discount_pct=DISCOUNT,
    gross_revenue=AMOUNT,
    standard_cost=AMOUNT,
    gross_profit=AMOUNT,
    profit_margin_pct=MARGIN,
    return_flag=INT,
    etl_batch_id=TEXT,
    etl_load_date=DATE,
)

# The fact schema plus the source ids its keys were resolved from, for tables that reprocess their rows.
TRACEABLE_FACT = build_schema(
    *FACT_SALES, *(field for field in STG_SALES if field.name not in FACT_SALES.names)
)

FEED_SCHEMAS = {
    "stg_sales": STG_SALES,
    "stg_customers": STG_CUSTOMERS,
    "stg_products": STG_PRODUCTS,
    "stg_stores": STG_STORES,
    "stg_promotions": STG_PROMOTIONS,
    "stg_tier_changes": STG_TIER_CHANGES,
    "pos_export_lines": POS_EXPORT_LINES,
    "pos_file_arrivals": POS_FILE_ARRIVALS,
}

STAR_TABLE_SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_store": DIM_STORE,
    "dim_promotion": DIM_PROMOTION,
    "fact_sales": FACT_SALES,
}

# The feeds that the warehouse publishes in its staging layer.
STAGING_TABLES = ("stg_sales", "stg_customers", "stg_products", "stg_stores")

LAYER_BY_TABLE = {
    **dict.fromkeys(STAGING_TABLES, "staging"),
    **{
        name: "facts" if name == "fact_sales" else "dimensions"
        for name in STAR_TABLE_SCHEMAS
    },
}
