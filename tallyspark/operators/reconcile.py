"""Reconcile other systems' ledger exports against the recomputed ledger.

Exports are parsed to typed rows, labels are mapped onto the ledger's
category names, rows are summed into (date, store, category) cells, and the
cells are compared with a full outer join.  Everything is keyed by store-day
and category, so the comparison shuffles small aggregated cells, never raw
export rows against raw POS rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import parse as P
from tallyspark.functions.parse import MONEY
from tallyspark.operators.ledger import CANONICAL_CATEGORIES, REGISTER_ADJUSTMENT

# Exact label rewrites applied before matching canonical names.
LABEL_REWRITES = {"3rd Party - Grubhub": "3rd Party - GrubHub"}
POS_PREFIX = "POS:"
UNMAPPED_POS = "Unmapped POS"
COMBINED_ONLINE = "Online Deposits"
ONLINE_SEPARATE = ["Online Credit card", "Online Gift Card", "Online Credit Card Tips"]
ONLINE_COMBINED_IGNORED = ["Online Credit card", "Online Gift Card"]
SUMMARY_CATEGORY = "total"
OVER_SHORT = "Cash Over/Short Adjustment"
REGISTER_AUDIT = "Register Audit"


def _amount(c: str):
    """(value, error) of an export amount: $ , and spaces removed, (x) negative."""
    t = F.regexp_replace(F.coalesce(F.col(c), F.lit("")), r"[\$,\s]", "")
    neg = t.rlike(r"^\(.*\)$")
    body = F.regexp_replace(t, r"^\((.*)\)$", "$1")
    v = body.try_cast(MONEY)
    value = F.when(t == "", F.lit(0).cast(MONEY)).otherwise(F.coalesce(F.when(neg, -v).otherwise(v), F.lit(0).cast(MONEY)))
    error = (t != "") & v.isNull()
    return value, error


def export_rows(raw: DataFrame) -> DataFrame:
    """Typed export rows: dates, store numbers and signed decimal amounts."""
    debit, de = _amount("debit")
    credit, ce = _amount("credit")
    store = F.regexp_replace(F.regexp_extract(P.trim_text("class_text"), r"^([^ \-]*)", 1), r"\.0+$", "")
    return raw.select(
        "source", "file_name", "line_no",
        P.parse_any_date("date_text").alias("business_date"),
        F.when(store == "", None).otherwise(store).alias("store_number"),
        P.trim_text("category").alias("category"),
        debit.alias("debit"), credit.alias("credit"),
        P.clean_number_key("account_number").alias("account_number"),
        P.trim_text("account_name").alias("account_name"),
        P.trim_text("memo").alias("memo"),
        (de | ce).alias("amount_error"),
    )


def clean_label(c: Column) -> Column:
    """Control characters removed, white space collapsed, trimmed."""
    no_ctrl = F.regexp_replace(c, r"[\x00-\x1f\x7f]", "")
    return F.trim(F.regexp_replace(no_ctrl, r"\s+", " "))


def _canonical_by_lower() -> Column:
    return F.create_map(*[x for name in CANONICAL_CATEGORIES for x in (F.lit(name.lower()), F.lit(name))])


def with_mapping(rows: DataFrame, label_col: str) -> DataFrame:
    """Add label (cleaned, prefix stripped), category and mapped for a raw label column.

    In order: strip a case-insensitive POS: prefix, apply exact rewrites,
    take the canonical name equal to the label ignoring case, else the
    fallback for prefixed labels, else the cleaned label.
    """
    cleaned = clean_label(F.col(label_col))
    step = rows.select("*", cleaned.alias("_clean"))
    prefixed = F.lower(F.col("_clean")).startswith(POS_PREFIX.lower())
    body = F.when(prefixed, F.trim(F.regexp_replace("_clean", f"^(?i){POS_PREFIX}", ""))).otherwise(F.col("_clean"))
    for old, new in LABEL_REWRITES.items():
        body = F.when(body == old, new).otherwise(body)
    step = step.select("*", prefixed.alias("_prefixed"), body.alias("label"))
    canonical = F.element_at(_canonical_by_lower(), F.lower(F.col("label")))
    category = F.coalesce(canonical, F.when(F.col("_prefixed"), F.lit(UNMAPPED_POS)), F.col("label"))
    return step.select("*", category.alias("category"), canonical.isNotNull().alias("mapped")).drop("_clean", "_prefixed")


def category_mapping(rows: DataFrame) -> DataFrame:
    m = with_mapping(rows.withColumnRenamed("category", "raw_category"), "raw_category")
    return m.select("file_name", "line_no", "raw_category", "category", "mapped")


def mapped_rows(rows: DataFrame) -> DataFrame:
    return with_mapping(rows.withColumnRenamed("category", "raw_category"), "raw_category")


def in_scope(mapped: DataFrame, listed_numbers: DataFrame, start, end) -> DataFrame:
    """Rows kept for cells: dated in range, not the summary, non-zero, listed store, mapped."""
    return mapped.where(
        F.col("business_date").between(F.lit(start), F.lit(end))
        & (F.lower(F.col("raw_category")) != SUMMARY_CATEGORY)
        & ((F.col("debit") != 0) | (F.col("credit") != 0))
        & F.col("mapped")
    ).join(listed_numbers, "store_number", "left_semi")


def ledger_cells(scoped: DataFrame) -> DataFrame:
    return scoped.groupBy("source", "business_date", "store_number", "category").agg(
        F.sum("debit").cast(MONEY).alias("debit"), F.sum("credit").cast(MONEY).alias("credit"), F.count("*").alias("rows")
    )


def combined_online(mapped: DataFrame) -> DataFrame:
    """Per file: one combined online-deposit line and no separate online lines."""
    g = mapped.groupBy("file_name").agg(
        F.first("source").alias("source"),
        F.bool_or(F.lower(F.col("label")) == COMBINED_ONLINE.lower()).alias("has_combined"),
        F.bool_or(F.col("category").isin(*ONLINE_SEPARATE)).alias("has_separate"),
    )
    ignored = F.when(F.col("has_combined") & ~F.col("has_separate"), F.array(*[F.lit(c) for c in ONLINE_COMBINED_IGNORED])).otherwise(
        F.array().cast("array<string>")
    )
    return g.select("file_name", "source", "has_combined", "has_separate", ignored.alias("ignored"))


def ignored_cells(mapped: DataFrame, detection: DataFrame) -> DataFrame:
    """(business_date, store_number, category) cells ignored because their file combines online sales."""
    files = detection.where(F.size("ignored") > 0).select("file_name", F.explode("ignored").alias("category"))
    days = mapped.where(F.col("business_date").isNotNull()).select("file_name", "business_date", "store_number").distinct()
    return days.join(files, "file_name").select("business_date", "store_number", "category").distinct()


def compare(left: DataFrame, right: DataFrame, ignored: DataFrame | None = None, tolerance="0") -> DataFrame:
    """Classify every (date, store, category) cell of two ledgers."""
    keys = ["business_date", "store_number", "category"]
    zero = F.lit(0).cast(MONEY)
    l = left.select(*keys, F.round("debit", 2).alias("left_debit"), F.round("credit", 2).alias("left_credit"))
    r = right.select(*keys, F.round("debit", 2).alias("right_debit"), F.round("credit", 2).alias("right_credit"))
    j = l.join(r, keys, "full").where(F.col("category") != OVER_SHORT)
    if ignored is not None:
        j = j.join(ignored, keys, "left_anti")
    ld, lc, rd, rc = [F.coalesce(F.col(c), zero).cast(MONEY) for c in ("left_debit", "left_credit", "right_debit", "right_credit")]
    tol = F.lit(tolerance).cast(MONEY)
    p_ld, p_lc, p_rd, p_rc = [F.abs(x) > tol for x in (ld, lc, rd, rc)]
    left_any, right_any = p_ld | p_lc, p_rd | p_rc
    adj = F.col("category") == REGISTER_ADJUSTMENT
    missing = (p_rd & ~p_ld) | (p_rc & ~p_lc)
    different = (p_rd & p_ld & (F.abs(ld - rd) > tol)) | (p_rc & p_lc & (F.abs(lc - rc) > tol))
    wrong_side = ~adj & ((p_rd & p_lc) | (p_rc & p_ld))
    issue = F.when(missing, "missing").when(wrong_side, "wrong side").when(different, "different")
    status = (
        F.when(left_any & ~right_any, "left_only")
        .when(right_any & ~left_any, F.when(adj, "match").otherwise("right_only"))
        .when(issue.isNull(), "match")
        .otherwise("mismatch")
    )
    keep = (left_any | right_any) & ~(left_any & ~right_any & F.col("category").isin(REGISTER_AUDIT, REGISTER_ADJUSTMENT))
    return j.where(keep).select(
        *keys, ld.alias("left_debit"), lc.alias("left_credit"), rd.alias("right_debit"), rc.alias("right_credit"),
        status.alias("status"),
        F.when(left_any & right_any, issue).alias("issue"),
        ((ld + lc) - (rd + rc)).cast(MONEY).alias("variance"),
        ((ld - lc) - (rd - rc)).cast(MONEY).alias("net_variance"),
    )


def match_rates(cells: DataFrame) -> DataFrame:
    s = F.col("status")
    return cells.groupBy("category", "business_date").agg(
        F.count_if(s == "match").alias("matches"),
        F.count_if(s.isin("match", "mismatch", "right_only")).alias("stores_with_data"),
    ).select(
        "category", "business_date", "matches", "stores_with_data",
        F.when(F.col("stores_with_data") > 0, F.col("matches") / F.col("stores_with_data")).cast("double").alias("rate"),
    )


def discrepancy_report(cells: DataFrame) -> DataFrame:
    order = {c: i for i, c in enumerate(CANONICAL_CATEGORIES)}
    rank = F.lit(len(order)).cast("int")
    for name, i in order.items():
        rank = F.when(F.col("category") == name, F.lit(i)).otherwise(rank)
    mism = cells.where(F.col("status") == "mismatch").select(
        "business_date", "store_number", F.lit("mismatch").alias("kind"), "category",
        F.lit(None).cast("string").alias("categories"), F.lit(1).alias("count"), "issue", "variance",
    )
    sided = cells.where(F.col("status").isin("left_only", "right_only")).select("*", rank.alias("rank"))
    lists = sided.groupBy("business_date", "store_number", F.col("status").alias("kind")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "category"))).alias("cats")
    )
    lists = lists.select(
        "business_date", "store_number", "kind", F.lit(None).cast("string").alias("category"),
        F.array_join(F.transform("cats", lambda x: x["category"]), ", ").alias("categories"),
        F.size("cats").alias("count"), F.lit(None).cast("string").alias("issue"), F.lit(None).cast(MONEY).alias("variance"),
    )
    return mism.unionByName(lists)


def unbalanced_days(rows: DataFrame, tolerance="0.00") -> DataFrame:
    g = rows.where(F.col("business_date").isNotNull() & (F.lower(F.coalesce(F.col("category"), F.lit(""))) != SUMMARY_CATEGORY))
    g = g.groupBy("source", "business_date", "store_number").agg(
        F.sum("debit").cast(MONEY).alias("debit"), F.sum("credit").cast(MONEY).alias("credit")
    )
    g = g.withColumn("difference", (F.col("debit") - F.col("credit")).cast(MONEY))
    return g.where(F.abs("difference") > F.lit(tolerance).cast(MONEY))


def missing_account_fields(rows: DataFrame) -> DataFrame:
    g = rows.where(F.col("business_date").isNotNull() & (F.lower(F.coalesce(F.col("category"), F.lit(""))) != SUMMARY_CATEGORY))

    def blank(c):
        return F.coalesce(P.trim_text(c), F.lit("")) == ""

    names = F.concat_ws(
        ", ",
        F.when(blank("account_number"), F.lit("account number")),
        F.when(blank("account_name"), F.lit("account name")),
        F.when(blank("memo"), F.lit("memo")),
    )
    return g.select("file_name", "line_no", "store_number", "category", names.alias("blank_fields")).where(F.col("blank_fields") != "")


def check_accounts(scoped: DataFrame) -> DataFrame:
    """Vendor account numbers and names against the books' mapping."""
    books = scoped.where(F.col("source") == "books")
    mapping = books.groupBy("store_number", "category").agg(
        F.max_by(F.struct("account_number", "account_name"), F.struct("file_name", "line_no")).alias("m"),
        (F.count_distinct(F.struct(F.coalesce("account_number", F.lit("")), F.coalesce("account_name", F.lit("")))) - 1)
        .cast("int").alias("conflicts"),
    ).select("store_number", "category", F.col("m.account_number").alias("map_number"), F.col("m.account_name").alias("map_name"), "conflicts")
    vendor = scoped.where(F.col("source") == "vendor").groupBy("store_number", "category", "account_number", "account_name").agg(
        F.count("*").alias("rows")
    )
    j = vendor.join(mapping, ["store_number", "category"], "left")
    status = (
        F.when(F.col("map_number").isNull() & F.col("map_name").isNull() & F.col("conflicts").isNull(), "no_mapping")
        .when(F.col("account_number").eqNullSafe(F.col("map_number")) & F.col("account_name").eqNullSafe(F.col("map_name")), "match")
        .otherwise("mismatch")
    )
    checked = j.select("store_number", "category", "account_number", "account_name", status.alias("status"), "rows", "conflicts")
    unused = mapping.join(vendor.select("store_number", "category").distinct(), ["store_number", "category"], "left_anti").select(
        "store_number", "category", F.col("map_number").alias("account_number"), F.col("map_name").alias("account_name"),
        F.lit("unused").alias("status"), F.lit(0).cast("bigint").alias("rows"), "conflicts",
    )
    return checked.unionByName(unused)


def diff_account_mappings(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare each category's set of (number, name) pairs on two sides."""
    def pairs(df, name):
        return df.groupBy("category").agg(
            F.array_sort(
                F.collect_set(
                    F.struct(
                        F.coalesce(F.col("account_number"), F.lit("")).alias("number"),
                        F.coalesce(F.col("account_name"), F.lit("")).alias("name"),
                    )
                )
            ).alias(name)
        )

    j = pairs(left, "left_accounts").join(pairs(right, "right_accounts"), "category", "full")
    empty = F.array().cast("array<struct<number:string,name:string>>")
    la, ra = F.coalesce("left_accounts", empty), F.coalesce("right_accounts", empty)
    ln = F.array_sort(F.array_distinct(F.transform(la, lambda x: x["number"])))
    rn = F.array_sort(F.array_distinct(F.transform(ra, lambda x: x["number"])))
    status = (
        F.when(F.size(la) == 0, "missing_left").when(F.size(ra) == 0, "missing_right")
        .when(ln != rn, "number_differs").when(la != ra, "name_differs")
    )
    return j.select("category", la.alias("left_accounts"), ra.alias("right_accounts"), status.alias("status")).where(
        F.col("status").isNotNull()
    )


def validate_exports(mapped: DataFrame, scoped: DataFrame) -> DataFrame:
    kept = scoped.groupBy("file_name").agg(F.count("*").alias("rows"), F.bool_or(F.col("mapped")).alias("has_expected"))
    observed = mapped.groupBy("file_name").agg(F.slice(F.array_sort(F.collect_set("category")), 1, 12).alias("observed"))
    j = observed.join(kept, "file_name", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    has = F.coalesce("has_expected", F.lit(False))
    return j.select("file_name", rows.alias("rows"), has.alias("has_expected"), ((rows > 0) & has).alias("valid"), "observed")


def nearest_earlier_head(rows: DataFrame, is_head: Column, block: int = 100_000) -> DataFrame:
    """Add ``head_line``: the line_no of the nearest row at or before each row that is a head.

    A parallel prefix scan: rows are cut into blocks of ``block`` line
    numbers per file, each block is scanned on its own, and the last head of
    all earlier blocks (a table of one row per block) fills rows whose block
    has no earlier head.  No task ever holds a whole file.
    """
    b = F.floor(F.col("line_no") / F.lit(block))
    r = rows.select("*", is_head.alias("_is_head"), b.alias("_block"))
    in_block = Window.partitionBy("file_name", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("_local", F.max(F.when(F.col("_is_head"), F.col("line_no"))).over(in_block))
    last = r.groupBy("file_name", "_block").agg(F.max(F.when(F.col("_is_head"), F.col("line_no"))).alias("_last"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select("file_name", "_block", F.max("_last").over(before).alias("_carry"))
    return (
        r.join(carry, ["file_name", "_block"], "left")
        .withColumn("head_line", F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_local", "_carry", "_block")
    )


def merge_continuations(raw: DataFrame, text_cols: list) -> DataFrame:
    """Fold rows with a blank date into the nearest earlier dated row of the same file.

    Each continuation's non-blank values are appended to the head's, each
    preceded by " | "; continuation rows before any dated row are dropped.
    """
    has_date = F.coalesce(P.trim_text("date_text"), F.lit("")) != ""
    g = nearest_earlier_head(raw, has_date).where(F.col("head_line").isNotNull())
    aggs = [F.max_by(F.struct(*raw.columns), F.col("_is_head").cast("int")).alias("_h")]
    for c in text_cols:
        cont = F.when(~F.col("_is_head") & (F.coalesce(P.trim_text(c), F.lit("")) != ""), F.col(c))
        aggs.append(F.array_sort(F.collect_list(F.when(cont.isNotNull(), F.struct(F.col("line_no"), cont.alias("v"))))).alias(f"_c_{c}"))
    aggs.append(F.count_if(~F.col("_is_head")).cast("int").alias("continued"))
    merged = g.groupBy("file_name", "head_line").agg(*aggs)
    out = [F.col("file_name"), F.col("head_line").alias("line_no")]
    for c in raw.columns:
        if c in ("file_name", "line_no"):
            continue
        if c in text_cols:
            parts = F.transform(F.col(f"_c_{c}"), lambda x: F.concat(F.lit(" | "), x["v"]))
            head = F.col(f"_h.{c}")
            out.append(F.when(F.size(parts) > 0, F.concat(F.coalesce(head, F.lit("")), F.array_join(parts, ""))).otherwise(head).alias(c))
        else:
            out.append(F.col(f"_h.{c}").alias(c))
    out.append(F.col("continued"))
    return merged.select(*out)


ADJUSTMENT_GRADES = ["close", "not close", "no value", "store-day not found"]


def expected_adjustments(raw: DataFrame, start, end) -> DataFrame:
    """Typed adjustments of a range; rows without a store, a side or an amount other than zero are left out."""
    rows = raw.select(
        "file_name", "line_no", P.store_key("store_text").alias("store_number"), P.parse_any_date("date_text").alias("business_date"),
        F.lower(P.trim_text("side")).alias("side"), P.parse_dollars("amount").alias("expected"),
    )
    return rows.where(
        F.col("store_number").isNotNull() & F.col("side").isin("debit", "credit") & (F.col("expected") != 0)
        & F.col("business_date").between(F.lit(start), F.lit(end))
    )


def check_adjustments(expected: DataFrame, cells: DataFrame, listed_numbers: DataFrame, close="1.00") -> DataFrame:
    """Look up each expected register adjustment in a ledger's cells and grade it.

    ``close`` is the largest difference of an amount graded close, ``exact`` marks
    those without any.  ``no value`` means that the store-day has no adjustment on
    that side, ``store-day not found`` that the store is not one of ours.
    """
    keys = ["business_date", "store_number"]
    found = cells.where(F.col("category") == REGISTER_ADJUSTMENT).select(*keys, "debit", "credit")
    rows = expected.join(listed_numbers.withColumn("_listed", F.lit(True)), "store_number", "left").join(found, keys, "left")
    value = F.coalesce(F.when(F.col("side") == "debit", F.col("debit")).otherwise(F.col("credit")), F.lit(0)).cast(MONEY)
    difference = (value - F.col("expected")).cast(MONEY)
    grade = (
        F.when(F.col("_listed").isNull(), "store-day not found")
        .when(value == 0, "no value")
        .when(F.abs(difference) <= F.lit(close).cast(MONEY), "close")
        .otherwise("not close")
    )
    looked_up = F.when(F.col("_listed"), value)
    return rows.select(
        "file_name", "line_no", *keys, "side", "expected", looked_up.alias("found"),
        F.when(F.col("_listed"), difference).alias("difference"), grade.alias("grade"),
        F.coalesce(F.col("_listed") & (difference == 0), F.lit(False)).alias("exact"),
    )


def adjustment_totals(checked: DataFrame) -> DataFrame:
    """Counts and amounts per grade, and over all grades (``grade`` null)."""
    return checked.groupingSets([["grade"], []], "grade").agg(
        F.count("*").alias("adjustments"), F.count_if("exact").alias("exact"), F.count_distinct("business_date", "store_number").alias("store_days"),
        F.coalesce(F.sum("expected"), F.lit(0)).cast(MONEY).alias("expected"), F.coalesce(F.sum("found"), F.lit(0)).cast(MONEY).alias("found"),
    )


ONLINE_CARD = "Online Credit card"
ONLINE_CARD_MEMOS = ["Online Credit card", "Daily Sales: Online Credit card"]


def route_by_memo(scoped: DataFrame) -> DataFrame:
    """Per cell of online card sales, the lines whose memo names them and those set aside.

    Other deposits are booked under the same category; only their memo differs.
    """
    kept = F.coalesce(F.col("memo").isin(ONLINE_CARD_MEMOS), F.lit(False))

    def total(side: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(side))), F.lit(0)).cast(MONEY)

    return scoped.where(F.col("category") == ONLINE_CARD).groupBy("source", "business_date", "store_number").agg(
        total("debit", kept).alias("kept_debit"), total("credit", kept).alias("kept_credit"),
        total("debit", ~kept).alias("aside_debit"), total("credit", ~kept).alias("aside_credit"), F.count_if(~kept).alias("aside_lines"),
    )


def late_entries_in_export(audited: DataFrame, cells: DataFrame) -> DataFrame:
    """Whether an export holds drawer entries made after their business date once, twice or not at all.

    ``audited`` are the rows of ``audit.drawer_audit``.  An entry is a transaction
    id with a counted row and no netted void, however often it was delivered; rows
    without an id are entries of their own.
    """
    keys = ["business_date", "store_number"]
    own = F.when(F.coalesce("transaction_id", F.lit("")) == "", F.struct("snapshot_date", "line_no"))
    first = F.when(F.col("status") == "counted", F.struct("snapshot_date", "line_no", "contribution", "create_time"))
    entries = audited.groupBy(*keys, "type_name", "transaction_id", own.alias("own")).agg(
        F.min(first).alias("e"), F.bool_or(F.col("status") == "void_netted").alias("netted")
    ).where(F.col("e").isNotNull() & ~F.col("netted"))
    late = F.coalesce(F.to_date("e.create_time") > F.col("business_date"), F.lit(False))
    category = F.when(F.col("type_name") == "Payins", "Payin").otherwise("Payout")
    sums = entries.groupBy(*keys, category.alias("category")).agg(
        F.count_if(late).alias("late_entries"), F.coalesce(F.sum(F.when(late, F.col("e.contribution"))), F.lit(0)).cast(MONEY).alias("late_amount"),
        F.sum("e.contribution").cast(MONEY).alias("pos_amount"),
    ).where(F.col("late_entries") > 0)
    theirs = cells.where(F.col("source") == "vendor").select(*keys, "category", (F.col("debit") + F.col("credit")).alias("_vendor"))
    vendor, pos, late_sum = F.coalesce("_vendor", F.lit(0)).cast(MONEY), F.col("pos_amount"), F.col("late_amount")
    status = F.when(vendor == pos, "included").when(vendor == pos - late_sum, "missing").when(vendor == pos + late_sum, "duplicated").otherwise("other")
    return sums.join(theirs, [*keys, "category"], "left").select(
        *keys, "category", "late_entries", "late_amount", "pos_amount", vendor.alias("vendor_amount"), status.alias("status")
    )


def comparison_readiness(dates: DataFrame, present: DataFrame, required: list[str], stores: DataFrame, cells: DataFrame) -> DataFrame:
    """What each of ``dates`` still lacks before its ledger can be compared.

    ``present`` names the tables (``name``) that have rows in a date's snapshot,
    ``stores`` the store-days that both exports must hold.  The journal is optional.
    """
    tables = present.groupBy("business_date").agg(F.collect_set("name").alias("_names"))
    empty = F.array().cast("array<string>")
    both = stores.select("business_date", "store_number", F.explode(F.array(F.lit("vendor"), F.lit("books"))).alias("source"))
    gaps = both.join(cells, ["business_date", "store_number", "source"], "left_anti").groupBy("business_date").agg(
        *[F.array_sort(F.collect_set(F.when(F.col("source") == s, F.col("store_number")))).alias(f"{s}_missing") for s in ("vendor", "books")]
    )
    names = F.coalesce("_names", empty)
    lists = {
        "missing_tables": F.array_sort(F.array_except(F.array(*[F.lit(t) for t in required]), names)),
        "vendor_missing": F.coalesce("vendor_missing", empty),
        "books_missing": F.coalesce("books_missing", empty),
    }
    ready = (F.size(lists["missing_tables"]) == 0) & (F.size(lists["vendor_missing"]) == 0) & (F.size(lists["books_missing"]) == 0)
    return dates.join(tables, "business_date", "left").join(gaps, "business_date", "left").select(
        "business_date", lists["missing_tables"].alias("missing_tables"), F.array_contains(names, "pos_journal").alias("has_journal"),
        lists["vendor_missing"].alias("vendor_missing"), lists["books_missing"].alias("books_missing"), ready.alias("ready"),
    )
