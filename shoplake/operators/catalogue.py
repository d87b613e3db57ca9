"""Product catalogue and the ordered substring rules that classify SKUs.

The rules are default data: a caller can pass other lists. Order matters: the
first rule that matches wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import strip
from shoplake.sources.tables import global_position

# Category and its SKU keywords, in priority order (case-sensitive substrings).
CATEGORY_RULES = [
    ("Challenge", ["CHAL"]),
    ("Originals", ["P28", "P56", "K4", "K8", "W4", "W8", "M4", "M8", "P-", "K-", "W-", "M-"]),
    ("Frisdrank", ["F12", "B12", "C12", "G12", "F-", "B-", "C-", "G-"]),
    ("Starter", ["Starter", "S-"]),
]
# Product family and its SKU keywords, in priority order.
FAMILY_RULES = [
    ("K4", ["K4", "K8", "K-"]),
    ("W4", ["W4", "W8", "W-"]),
    ("M4", ["M4", "M8", "M-", "MP-XL"]),
    ("P28", ["P28", "P56", "P-", "X2", "C2"]),
    ("S", ["Starter", "S-", "S-XL", "S-ACTIE_X"]),
    ("F12", ["F12", "F-", "F-X2", "F-XL"]),
    ("B12", ["B12", "B-"]),
    ("C12", ["C12", "C-"]),
    ("G12", ["G12", "G-"]),
]
# CRM counter field of each family.
FAMILY_FIELDS = {"K4": 8, "W4": 9, "M4": 10, "P28": 18, "S": 19, "F12": 17, "B12": 14, "C12": 15, "G12": 20}
# Keywords that mark a discounted product.
DISCOUNT_KEYWORDS = ["ACTIE", "X2", "XL", "korting", "-A", "-B", "K8", "M8", "W8", "56", "halfjaar", "jaar"]
# Base product names, tried in this order against the upper-cased SKU.
BASE_PRODUCT_ORDER = [
    ("S", "Starter"), ("P28", "Probiotica"), ("W4", "Waterkefir"), ("K4", "Kombucha"),
    ("M4", "Mix Originals"), ("G12", "Gember"), ("C12", "Citroen"), ("B12", "Bloem"),
    ("F12", "Frisdrank Mix"),
]
DISCOUNT_FIELD = 11
BUMP_FIELD = 12
UPSELL_FIELD = 22


def first_match(value: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """Label of the first rule with a keyword contained in ``value``; else null."""
    out = F.lit(None).cast("string")
    for label, keywords in reversed(rules):
        hit = F.lit(False)
        for kw in keywords:
            hit = hit | value.contains(kw)
        out = F.when(hit, F.lit(label)).otherwise(out)
    return out


def catalogue_skus(products: DataFrame) -> DataFrame:
    """SKU to product id: blank SKUs skipped, the greatest id wins (``_first`` is the smallest)."""
    sku = strip("sku")
    return (products.select(sku.alias("sku"), "id").filter(F.col("sku").isNotNull() & (F.col("sku") != ""))
            .groupBy("sku").agg(F.max("id").alias("product_id"), F.min("id").alias("_first")))


def build_catalogue(products: DataFrame) -> DataFrame:
    """SKU to product id with ``position``: the number of distinct SKUs that
    appear before this one in id order.
    """
    ranked = global_position(catalogue_skus(products), [F.col("_first")], "_pos")
    return ranked.select("sku", "product_id", (F.col("_pos") - 1).cast("int").alias("position"))


def classify(catalogue: DataFrame, category_rules=CATEGORY_RULES, family_rules=FAMILY_RULES,
             family_fields=FAMILY_FIELDS, discount_keywords=DISCOUNT_KEYWORDS) -> DataFrame:
    """Category, family, CRM field and discount flag of every catalogue SKU."""
    sku = F.col("sku")
    family = first_match(sku, family_rules)
    field = F.lit(None).cast("int")
    for fam, fld in family_fields.items():
        field = F.when(family == fam, F.lit(fld)).otherwise(field)
    discount = F.lit(False)
    for kw in discount_keywords:
        discount = discount | sku.contains(kw)
    return catalogue.select("sku", "product_id", first_match(sku, category_rules).alias("category"),
                            family.alias("family"), field.alias("field"), discount.alias("discount"))


def base_products(catalogue: DataFrame, family_rules=FAMILY_RULES, order=BASE_PRODUCT_ORDER) -> DataFrame:
    """Base product name from the upper-cased SKU; ``unknown`` when nothing matches."""
    lists = dict(family_rules)
    rules = [(name, lists[fam]) for fam, name in order]
    return catalogue.select("sku", F.coalesce(first_match(F.upper("sku"), rules), F.lit("unknown"))
                            .alias("base_product"))
