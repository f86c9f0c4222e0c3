"""Invoice documents: the size-pivoted product table, headers, product sheets, tax summaries and
the blocks of the printable invoice.

Every document is built for all invoices in one plan (one row per invoice or per document row);
restricting to some invoices is a semi join with a key DataFrame (``only_invoices``).
"The first line" of a group is always the line with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.money import as_total, rounded_rate, sum_nulls_as_zero, sum_where_both
from invoflow.functions.text import blank_if_null, trimmed
from invoflow.operators.keys import restrict_to_invoices
from invoflow.operators.latest import distinct_lines, first_line_values, one_per_line
from invoflow.operators.ranking import ordinal_within
from invoflow.schemas import DOCUMENT_SIZES, MONEY, PERCENT
from invoflow.sources.tables import read_table


def _keyed_lines(requester_lines: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct lines with the trimmed invoice number, projected to what a document needs."""
    cols = ["id"] + [c for c in columns if c not in ("id", "invoice_no")]
    lines = requester_lines.select(trimmed("invoice_no").alias("invoice_no"), *cols)
    return distinct_lines(lines)


def _line_values(requester_lines: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per (trimmed invoice number, keys, line id) with numeric line values; copies collapse."""
    lines = requester_lines.select(trimmed("invoice_no").alias("invoice_no"), "id", *keys, *values)
    return one_per_line(lines, ["invoice_no", *keys], values)


def only_invoices(df: DataFrame, invoice_keys: DataFrame | None, key: str = "invoice_no") -> DataFrame:
    """Restrict a finished document to the invoices listed in ``invoice_keys`` (column ``key``), if given.

    Restricting the input lines with ``operators.keys.restrict_to_invoices`` before building the
    document does the same with less work.
    """
    if invoice_keys is None:
        return df
    return restrict_to_invoices(df, invoice_keys, key, key)


def _zero(c: Column, zero) -> Column:
    return F.coalesce(c, F.lit(zero))


def invoice_size_pivot(requester_lines: DataFrame) -> DataFrame:
    """One row per (invoice, category, item): first-line details, quantities and codes by size."""
    lines = _keyed_lines(requester_lines, [
        "category", "item_name", "hsn_code", "fit", "shade_name", "mrp", "igst_percentage", "size",
        "item_code", "sales_quantity", "gross_amount", "igst_amount",
    ])
    first = first_line_values(["category", "item_name", "hsn_code", "fit", "shade_name", "mrp", "igst_percentage"])
    aggs = [first.alias("_first")]
    for size in DOCUMENT_SIZES:
        is_size = F.col("size") == size
        aggs.append(F.sum(F.when(is_size, _zero(F.col("sales_quantity"), 0)).otherwise(0)).alias(f"_{size}_qty"))
        aggs.append(F.max_by(F.col("item_code"), F.when(is_size, F.col("id"))).alias(f"_{size}_code"))
    aggs += [
        sum_nulls_as_zero("sales_quantity").alias("total_qty"),
        as_total(sum_nulls_as_zero("gross_amount")).alias("total_amt"),
        as_total(sum_nulls_as_zero("igst_amount")).alias("igst_amt"),
    ]
    grouped = lines.groupBy("invoice_no", "category", "item_name").agg(*aggs)
    return grouped.select(
        "invoice_no",
        blank_if_null("_first.category").alias("category_name"),
        blank_if_null("_first.item_name").alias("item_name"),
        blank_if_null("_first.hsn_code").alias("hsn_code"),
        blank_if_null("_first.fit").alias("fit"),
        blank_if_null("_first.shade_name").alias("color"),
        *[blank_if_null(f"_{s}_code").alias(f"{s.lower()}_item_code") for s in DOCUMENT_SIZES],
        *[F.col(f"_{s}_qty").cast("bigint").alias(f"{s.lower()}_qty") for s in DOCUMENT_SIZES],
        F.col("total_qty").cast("bigint").alias("total_qty"),
        "total_amt",
        _zero(F.col("_first.mrp"), 0).cast(MONEY).alias("per_amt"),
        _zero(F.col("_first.igst_percentage"), 0).cast(PERCENT).alias("igst_per"),
        "igst_amt",
    )


HEADER_TEXT_COLUMNS = [
    "branch_name", "seller_gst_no", "seller_state", "party_branch_name", "party_gst_no", "party_address",
    "party_state", "party_emailid", "party_phone",
]


def funder_rerequest_terms(funder_lines: DataFrame) -> DataFrame:
    """Per trimmed seller invoice number, re-request terms of the funder line with the smallest id."""
    lines = funder_lines.select(
        trimmed("requester_invoice_no").alias("invoice_no"), "id", "rerequest_amount", "rerequest_percentage"
    )
    first = F.min_by(F.struct("rerequest_amount", "rerequest_percentage"), F.col("id"))
    return lines.groupBy("invoice_no").agg(first.alias("_terms")).select(
        "invoice_no",
        F.col("_terms.rerequest_amount").alias("_rerequest_amount"),
        F.col("_terms.rerequest_percentage").alias("_rerequest_percentage"),
    )


def invoice_document_header(requester_lines: DataFrame, funder_lines: DataFrame) -> DataFrame:
    """One header per invoice: first-line seller and buyer details, totals, funder re-request terms."""
    lines = _keyed_lines(
        requester_lines,
        ["invoice_date", "credit_period", *HEADER_TEXT_COLUMNS, "gross_amount", "igst_amount", "sales_quantity"],
    )
    first = first_line_values(["invoice_date", "credit_period", *HEADER_TEXT_COLUMNS])
    totals = lines.groupBy("invoice_no").agg(
        first.alias("_first"),
        sum_nulls_as_zero("gross_amount").alias("_gross"),
        sum_nulls_as_zero("igst_amount").alias("_igst"),
        sum_nulls_as_zero("sales_quantity").alias("_qty"),
    )
    joined = totals.join(funder_rerequest_terms(funder_lines), "invoice_no", "left")
    text = {c: blank_if_null(f"_first.{c}").alias("party_email" if c == "party_emailid" else c)
            for c in HEADER_TEXT_COLUMNS}
    return joined.select(
        "invoice_no",
        F.col("_first.invoice_date").alias("invoice_date"),
        *text.values(),
        as_total(F.col("_gross")).alias("total_amount"),
        F.col("_qty").cast("bigint").alias("total_quantity"),
        as_total(F.col("_igst")).alias("total_igst_amt"),
        as_total(F.col("_gross") + F.col("_igst")).alias("net_amount"),
        F.col("_first.credit_period").alias("credit_period"),
        _zero(F.round(F.col("_rerequest_amount"), 2), 0).cast(MONEY).alias("rerequest_amount"),
        _zero(F.round(F.col("_rerequest_percentage"), 2), 0.0).cast("double").alias("rerequest_percentage"),
    )


def invoice_products(requester_lines: DataFrame) -> DataFrame:
    """Every product line with its amount and unit rate (0 for a zero quantity)."""
    lines = _keyed_lines(requester_lines, [
        "invoice_date", "category", "item_name", "item_code", "hsn_code", "fit", "shade_name", "size", "mrp",
        "sales_quantity", "gross_amount",
    ])
    qty = F.col("sales_quantity")
    rate = F.when(qty == 0, F.lit(0)).otherwise(rounded_rate("gross_amount", qty))
    return lines.select(
        "invoice_no", "id", "invoice_date", F.col("category").alias("category_name"), "item_name", "item_code",
        "hsn_code", "fit", F.col("shade_name").alias("color"), "size", "mrp", qty.alias("qty"),
        F.col("gross_amount").cast("decimal(10,2)").alias("amt"), rate.cast("decimal(10,2)").alias("rate"),
    )


def hsn_summary(requester_lines: DataFrame) -> DataFrame:
    """Per invoice and tax classification code: quantity, highest rates, MRP, taxable, tax, net."""
    lines = _line_values(requester_lines, ["hsn_code"], [
        "sales_quantity", "cgst_percentage", "sgst_percentage", "igst_percentage", "mrp", "taxable_amount",
        "igst_amount",
    ])
    grouped = lines.groupBy("invoice_no", "hsn_code").agg(
        F.sum("sales_quantity").alias("total_qty"),
        F.max("cgst_percentage").alias("cgst"),
        F.max("sgst_percentage").alias("sgst"),
        F.max("igst_percentage").alias("igst"),
        F.sum("mrp").alias("mrp"),
        F.sum("taxable_amount").alias("tax_amt"),
        F.sum("igst_amount").alias("igst_amt"),
        sum_where_both("taxable_amount", "igst_amount").alias("net_amt"),
    )
    return grouped.select(
        "invoice_no",
        blank_if_null("hsn_code").alias("hsn_code"),
        _zero(F.col("total_qty"), 0).cast("bigint").alias("total_qty"),
        *[_zero(F.col(c), 0).cast(PERCENT).alias(c) for c in ("cgst", "sgst", "igst")],
        *[as_total(_zero(F.col(c), 0)).alias(c) for c in ("mrp", "tax_amt", "igst_amt", "net_amt")],
    )


def hsn_totals(requester_lines: DataFrame) -> DataFrame:
    """Per invoice, the sums of its tax classification rows."""
    summary = hsn_summary(requester_lines)
    return summary.groupBy("invoice_no").agg(
        F.sum("total_qty").cast("bigint").alias("total_qty"),
        as_total(F.sum("mrp")).alias("total_mrp"),
        as_total(F.sum("tax_amt")).alias("total_tax_amt"),
        as_total(F.sum("igst_amt")).alias("total_igst_amt"),
        as_total(F.sum("net_amt")).alias("total_net_amt"),
    )


def printable_lines(requester_lines: DataFrame) -> DataFrame:
    """Line block of the printable invoice: serial number by id, unit rate for positive quantities."""
    lines = _keyed_lines(requester_lines, [
        "hsn_code", "category", "item_code", "item_name", "size", "sales_quantity", "mrp", "gross_amount",
    ])
    qty = F.col("sales_quantity")
    rate = F.when(qty > 0, _zero(rounded_rate("gross_amount", qty), 0)).otherwise(F.lit(0))
    numbered = ordinal_within(lines, "invoice_no", "id", "serial")
    return numbered.select(
        "invoice_no", "serial", "id", "hsn_code", "category", "item_code", "item_name",
        "size", "sales_quantity", "mrp", rate.cast(MONEY).alias("per_rate"), "gross_amount",
    )


def printable_tax_summary(requester_lines: DataFrame) -> DataFrame:
    """Tax block of the printable invoice: per tax classification code, first-line rates and sums."""
    lines = _line_values(requester_lines, ["hsn_code"], [
        "cgst_percentage", "sgst_percentage", "igst_percentage", "sales_quantity", "gross_amount", "igst_amount",
    ])
    grouped = lines.groupBy("invoice_no", "hsn_code").agg(
        first_line_values(["cgst_percentage", "sgst_percentage", "igst_percentage"]).alias("_first"),
        sum_nulls_as_zero("sales_quantity").alias("_qty"),
        sum_nulls_as_zero("gross_amount").alias("_taxable"),
        sum_nulls_as_zero("igst_amount").alias("_igst"),
    )
    return grouped.select(
        "invoice_no", "hsn_code",
        F.col("_qty").cast("bigint").alias("total_quantity"),
        *[_zero(F.col(f"_first.{c}"), 0).cast(PERCENT).alias(c)
          for c in ("cgst_percentage", "sgst_percentage", "igst_percentage")],
        as_total(F.col("_taxable")).alias("taxable_amount"),
        as_total(F.col("_igst")).alias("igst_amount"),
        as_total(F.col("_taxable") + F.col("_igst")).alias("net_amount"),
    )


def printable_totals(requester_lines: DataFrame) -> DataFrame:
    """Grand-total block of the printable invoice with its printed date ('05 Mar 2024')."""
    lines = _line_values(requester_lines, [], ["invoice_date", "sales_quantity", "gross_amount", "igst_amount"])
    grouped = lines.groupBy("invoice_no").agg(
        F.min_by(F.col("invoice_date"), F.col("id")).alias("_date"),
        sum_nulls_as_zero("sales_quantity").alias("_qty"),
        sum_nulls_as_zero("gross_amount").alias("_gross"),
        sum_nulls_as_zero("igst_amount").alias("_igst"),
    )
    return grouped.select(
        "invoice_no",
        F.date_format("_date", "dd MMM yyyy").alias("invoice_date_text"),
        F.col("_qty").cast("bigint").alias("total_quantity"),
        as_total(F.col("_gross")).alias("total_gross"),
        as_total(F.col("_igst")).alias("total_igst"),
        as_total(F.col("_gross") + F.col("_igst")).alias("grand_total"),
    )


def invoice_size_pivot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_size_pivot(read_table(spark, base_dir, "requester_lines"))


def invoice_document_header_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_document_header(
        read_table(spark, base_dir, "requester_lines"), read_table(spark, base_dir, "funder_lines")
    )


def invoice_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_products(read_table(spark, base_dir, "requester_lines"))


def hsn_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hsn_summary(read_table(spark, base_dir, "requester_lines"))


def hsn_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hsn_totals(read_table(spark, base_dir, "requester_lines"))


def printable_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return printable_lines(read_table(spark, base_dir, "requester_lines"))


def printable_tax_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return printable_tax_summary(read_table(spark, base_dir, "requester_lines"))


def printable_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return printable_totals(read_table(spark, base_dir, "requester_lines"))


# DuckDB statements of the same documents. Rates are rounded half away from zero exactly, on cents.
_DISTINCT_LINES = "WITH lines AS (SELECT DISTINCT ON (id) * FROM requester_lines)"


def _exact_rate_sql(amount: str, qty: str) -> str:
    cents = f"CAST({amount} * 100 AS HUGEINT)"
    return (f"CAST(sign({cents}) * sign({qty}) * ((abs({cents}) * 2 + abs({qty})) // (2 * abs({qty}))) "
            f"AS DECIMAL(20,0)) * 0.01")


INVOICE_SIZE_PIVOT_SQL = _DISTINCT_LINES + """
SELECT trim(invoice_no, ' ') AS invoice_no,
       coalesce(arg_min_null(category, id), '') AS category_name,
       coalesce(arg_min_null(item_name, id), '') AS item_name,
       coalesce(arg_min_null(hsn_code, id), '') AS hsn_code,
       coalesce(arg_min_null(fit, id), '') AS fit,
       coalesce(arg_min_null(shade_name, id), '') AS color,
""" + ",\n".join(
    f"       coalesce(arg_max_null(item_code, CASE WHEN size = '{s}' THEN id END), '') AS {s.lower()}_item_code"
    for s in DOCUMENT_SIZES
) + ",\n" + ",\n".join(
    f"       CAST(sum(CASE WHEN size = '{s}' THEN coalesce(sales_quantity, 0) ELSE 0 END) AS BIGINT) AS {s.lower()}_qty"
    for s in DOCUMENT_SIZES
) + """,
       CAST(sum(coalesce(sales_quantity, 0)) AS BIGINT) AS total_qty,
       CAST(sum(coalesce(gross_amount, 0)) AS DECIMAL(38,2)) AS total_amt,
       CAST(coalesce(arg_min_null(mrp, id), 0) AS DECIMAL(18,2)) AS per_amt,
       CAST(coalesce(arg_min_null(igst_percentage, id), 0) AS DECIMAL(5,2)) AS igst_per,
       CAST(sum(coalesce(igst_amount, 0)) AS DECIMAL(38,2)) AS igst_amt
FROM lines GROUP BY trim(invoice_no, ' '), category, item_name
"""

INVOICE_DOCUMENT_HEADER_SQL = _DISTINCT_LINES + """,
keyed AS (SELECT trim(invoice_no, ' ') AS k, * FROM lines),
firsts AS (SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY k ORDER BY id) = 1),
sums AS (
  SELECT k, sum(coalesce(gross_amount, 0)) AS g, sum(coalesce(igst_amount, 0)) AS i,
         sum(coalesce(sales_quantity, 0)) AS q
  FROM keyed GROUP BY k
),
terms AS (
  SELECT trim(requester_invoice_no, ' ') AS k, rerequest_amount, rerequest_percentage
  FROM funder_lines QUALIFY row_number() OVER (PARTITION BY trim(requester_invoice_no, ' ') ORDER BY id) = 1
)
SELECT f.k AS invoice_no, f.invoice_date, coalesce(f.branch_name, '') AS branch_name,
       coalesce(f.seller_gst_no, '') AS seller_gst_no, coalesce(f.seller_state, '') AS seller_state,
       coalesce(f.party_branch_name, '') AS party_branch_name, coalesce(f.party_gst_no, '') AS party_gst_no,
       coalesce(f.party_address, '') AS party_address, coalesce(f.party_state, '') AS party_state,
       coalesce(f.party_emailid, '') AS party_email, coalesce(f.party_phone, '') AS party_phone,
       CAST(s.g AS DECIMAL(38,2)) AS total_amount, CAST(s.q AS BIGINT) AS total_quantity,
       CAST(s.i AS DECIMAL(38,2)) AS total_igst_amt, CAST(s.g + s.i AS DECIMAL(38,2)) AS net_amount,
       f.credit_period,
       CAST(coalesce(round(t.rerequest_amount, 2), 0) AS DECIMAL(18,2)) AS rerequest_amount,
       CAST(coalesce(round(t.rerequest_percentage, 2), 0) AS DOUBLE) AS rerequest_percentage
FROM firsts f JOIN sums s USING (k) LEFT JOIN terms t USING (k)
"""

INVOICE_PRODUCTS_SQL = _DISTINCT_LINES + f"""
SELECT trim(invoice_no, ' ') AS invoice_no, id, invoice_date, category AS category_name, item_name, item_code,
       hsn_code, fit, shade_name AS color, size, mrp, sales_quantity AS qty,
       CAST(gross_amount AS DECIMAL(10,2)) AS amt,
       CAST(CASE WHEN sales_quantity = 0 THEN 0 ELSE {_exact_rate_sql("gross_amount", "sales_quantity")} END
            AS DECIMAL(10,2)) AS rate
FROM lines
"""

HSN_SUMMARY_SQL = _DISTINCT_LINES + """
SELECT trim(invoice_no, ' ') AS invoice_no, coalesce(hsn_code, '') AS hsn_code,
       CAST(coalesce(sum(sales_quantity), 0) AS BIGINT) AS total_qty,
       CAST(coalesce(max(cgst_percentage), 0) AS DECIMAL(5,2)) AS cgst,
       CAST(coalesce(max(sgst_percentage), 0) AS DECIMAL(5,2)) AS sgst,
       CAST(coalesce(max(igst_percentage), 0) AS DECIMAL(5,2)) AS igst,
       CAST(coalesce(sum(mrp), 0) AS DECIMAL(38,2)) AS mrp,
       CAST(coalesce(sum(taxable_amount), 0) AS DECIMAL(38,2)) AS tax_amt,
       CAST(coalesce(sum(igst_amount), 0) AS DECIMAL(38,2)) AS igst_amt,
       CAST(coalesce(sum(taxable_amount + igst_amount), 0) AS DECIMAL(38,2)) AS net_amt
FROM lines GROUP BY trim(invoice_no, ' '), hsn_code
"""

HSN_TOTALS_SQL = """
WITH summary AS (""" + HSN_SUMMARY_SQL + """)
SELECT invoice_no, CAST(sum(total_qty) AS BIGINT) AS total_qty, CAST(sum(mrp) AS DECIMAL(38,2)) AS total_mrp,
       CAST(sum(tax_amt) AS DECIMAL(38,2)) AS total_tax_amt, CAST(sum(igst_amt) AS DECIMAL(38,2)) AS total_igst_amt,
       CAST(sum(net_amt) AS DECIMAL(38,2)) AS total_net_amt
FROM summary GROUP BY invoice_no
"""

PRINTABLE_LINES_SQL = _DISTINCT_LINES + f"""
SELECT trim(invoice_no, ' ') AS invoice_no,
       CAST(row_number() OVER (PARTITION BY trim(invoice_no, ' ') ORDER BY id) AS INTEGER) AS serial,
       id, hsn_code, category, item_code, item_name, size, sales_quantity, mrp,
       CAST(CASE WHEN sales_quantity > 0 THEN coalesce({_exact_rate_sql("gross_amount", "sales_quantity")}, 0)
                 ELSE 0 END AS DECIMAL(18,2)) AS per_rate,
       gross_amount
FROM lines
"""

PRINTABLE_TAX_SUMMARY_SQL = _DISTINCT_LINES + """
SELECT trim(invoice_no, ' ') AS invoice_no, hsn_code,
       CAST(sum(coalesce(sales_quantity, 0)) AS BIGINT) AS total_quantity,
       CAST(coalesce(arg_min_null(cgst_percentage, id), 0) AS DECIMAL(5,2)) AS cgst_percentage,
       CAST(coalesce(arg_min_null(sgst_percentage, id), 0) AS DECIMAL(5,2)) AS sgst_percentage,
       CAST(coalesce(arg_min_null(igst_percentage, id), 0) AS DECIMAL(5,2)) AS igst_percentage,
       CAST(sum(coalesce(gross_amount, 0)) AS DECIMAL(38,2)) AS taxable_amount,
       CAST(sum(coalesce(igst_amount, 0)) AS DECIMAL(38,2)) AS igst_amount,
       CAST(sum(coalesce(gross_amount, 0)) + sum(coalesce(igst_amount, 0)) AS DECIMAL(38,2)) AS net_amount
FROM lines GROUP BY trim(invoice_no, ' '), hsn_code
"""

PRINTABLE_TOTALS_SQL = _DISTINCT_LINES + """
SELECT trim(invoice_no, ' ') AS invoice_no, strftime(arg_min_null(invoice_date, id), '%d %b %Y') AS invoice_date_text,
       CAST(sum(coalesce(sales_quantity, 0)) AS BIGINT) AS total_quantity,
       CAST(sum(coalesce(gross_amount, 0)) AS DECIMAL(38,2)) AS total_gross,
       CAST(sum(coalesce(igst_amount, 0)) AS DECIMAL(38,2)) AS total_igst,
       CAST(sum(coalesce(gross_amount, 0)) + sum(coalesce(igst_amount, 0)) AS DECIMAL(38,2)) AS grand_total
FROM lines GROUP BY trim(invoice_no, ' ')
"""
