"""Differences between deliveries: keyed row diffs, bag differences, key inference
and per-delivery verdicts.  All comparisons are joins or grouped counts on row
content, so equal deliveries cost one shuffle and nothing is compared pairwise.
"""

from __future__ import annotations

from itertools import combinations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import parse as P


def latest_per_key(rows: DataFrame, group: list, order: str = "line_no") -> DataFrame:
    """The last row (by ``order``) of each group."""
    others = [c for c in rows.columns if c not in group]
    return rows.groupBy(*group).agg(F.max_by(F.struct(*others), F.col(order)).alias("_r")).select(*group, "_r.*")


def keyed_diff(left: DataFrame, right: DataFrame, key: list, fields: list, pair_cols: list) -> DataFrame:
    """Removed, added and per-field changed rows between two keyed sides.

    ``pair_cols`` identify which left and right sides belong together (for
    example the two snapshot dates); they must be present on both inputs.
    """
    l = left.select(*pair_cols, *key, *[F.col(f).alias(f"l_{f}") for f in fields], F.col("_json").alias("l_json"))
    r = right.select(*pair_cols, *key, *[F.col(f).alias(f"r_{f}") for f in fields], F.col("_json").alias("r_json"))
    # A null in a key equals a null on the other side.
    names = pair_cols + key
    r = r.withColumnsRenamed({c: f"r_key_{c}" for c in names})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"r_key_{c}")) for c in names])
    j = l.join(r, same, "full").withColumns({c: F.coalesce(c, f"r_key_{c}") for c in names})
    left_present = F.col("l_json").isNotNull()
    right_present = F.col("r_json").isNotNull()
    null_s = F.lit(None).cast("string")
    changes = [
        F.when(left_present & ~right_present, F.struct(F.lit("removed").alias("change"), null_s.alias("field"), F.col("l_json").alias("left_value"), null_s.alias("right_value"))),
        F.when(right_present & ~left_present, F.struct(F.lit("added").alias("change"), null_s.alias("field"), null_s.alias("left_value"), F.col("r_json").alias("right_value"))),
    ]
    for f in fields:
        differs = left_present & right_present & ~F.col(f"l_{f}").eqNullSafe(F.col(f"r_{f}"))
        changes.append(F.when(differs, F.struct(F.lit("changed").alias("change"), F.lit(f).alias("field"), F.col(f"l_{f}").alias("left_value"), F.col(f"r_{f}").alias("right_value"))))
    return j.select(*pair_cols, *key, F.inline(F.filter(F.array(*changes), lambda x: x.isNotNull())))


def bag_difference(first: DataFrame, last: DataFrame, group: list, content: list) -> DataFrame:
    """Per group and content: copies removed (first minus last) and added (last minus first)."""
    signed = first.select(*group, *content, F.lit(1).alias("s")).unionByName(last.select(*group, *content, F.lit(-1).alias("s")))
    counts = signed.groupBy(*group, *content).agg(
        F.count_if(F.col("s") == 1).alias("in_first"), F.count_if(F.col("s") == -1).alias("in_last")
    )
    removed = counts.where(F.col("in_first") > F.col("in_last")).select(
        *group, F.lit("removed").alias("direction"), *content, (F.col("in_first") - F.col("in_last")).alias("copies")
    )
    added = counts.where(F.col("in_last") > F.col("in_first")).select(
        *group, F.lit("added").alias("direction"), *content, (F.col("in_last") - F.col("in_first")).alias("copies")
    )
    return removed.unionByName(added)


def _is_blank(column: str):
    return F.coalesce(P.trim_text(column), F.lit("")) == ""


def _copies_per_combination(sides: DataFrame, side_col: str, candidates: list, combos: list) -> DataFrame:
    """(combo, copies, blank): the most rows of a side that share values, and whether a row has only blanks.

    A row whose value in the first candidate is its own is alone in every
    combination with that column, so these count only the rows that share one.
    """
    rows = sides.select(F.col(side_col).alias("_side"), *candidates)
    first = candidates[0]
    shared = rows.groupBy("_side", first).agg(F.count("*").alias("_n")).where((F.col("_n") > 1) | _is_blank(first))
    shared = shared.select(F.col("_side").alias("_of"), F.col(first).alias("_value"))
    same = F.col("_side").eqNullSafe(F.col("_of")) & F.col(first).eqNullSafe(F.col("_value"))

    def counts(rows: DataFrame, columns: list, sets: dict) -> DataFrame:
        # A set's grouping id has a bit for each column that it leaves out.
        ids = {sum(1 << k for k, c in enumerate(reversed(columns)) if c not in cols): i for i, cols in sets.items()}
        combo = F.create_map(*[F.lit(x) for pair in ids.items() for x in pair])
        groups = rows.groupingSets([["_side", *cols] for cols in sets.values()], "_side", *columns).agg(
            F.count("*").alias("_n"), F.grouping_id().cast("int").alias("_set")
        )
        blank = reduce(and_, [_is_blank(c) for c in columns])
        per_set = groups.groupBy("_set").agg(F.max("_n").alias("copies"), F.bool_or(blank).alias("blank"))
        return per_set.select(F.element_at(combo, F.col("_set")).alias("combo"), "copies", "blank")

    # Any row is at least one copy of its own values.
    one = rows.limit(1).select(
        F.explode(F.lit(list(range(len(combos))))).alias("combo"), F.lit(1).cast("bigint").alias("copies"), F.lit(False).alias("blank")
    )
    with_first = {i: c for i, c in enumerate(combos) if first in c}
    out = one.unionByName(counts(rows.join(shared, same, "left_semi"), candidates, with_first))
    others = {i: c for i, c in enumerate(combos) if first not in c}
    return out.unionByName(counts(rows, candidates[1:], others)) if others else out


def infer_key(sides: DataFrame, side_col: str, candidates: list, max_size: int = 3) -> DataFrame:
    """Test every combination of up to ``max_size`` candidate columns as a key.

    A combination keys a side when no two rows share its values and no row
    has all of them blank.  The result lists each combination with its test
    results; ``chosen`` marks the first that keys every side, smallest first.
    """
    combos = [c for n in range(1, max_size + 1) for c in combinations(candidates, n)]
    per_combo = _copies_per_combination(sides, side_col, candidates, combos).groupBy("combo").agg(
        ((F.max("copies") == 1) & ~F.bool_or("blank")).alias("keys_every_side"), F.max("copies").alias("max_copies")
    )
    names = F.create_map(*[x for i, cols in enumerate(combos) for x in (F.lit(i), F.array(*[F.lit(c) for c in cols]))])
    out = per_combo.select(
        "combo", F.element_at(names, F.col("combo")).alias("columns"), "keys_every_side", "max_copies"
    ).withColumn("size", F.size("columns"))
    # One-row table of the first keying combination, joined on a constant.
    first = out.where("keys_every_side").agg(F.min("combo").alias("first")).withColumn("_g", F.lit(1))
    return out.withColumn("_g", F.lit(1)).join(first, "_g", "left").select(
        "columns", "size", "keys_every_side", "max_copies", F.coalesce(F.col("combo") == F.col("first"), F.lit(False)).alias("chosen")
    )


def delivery_verdicts(rows: DataFrame, raw_cols: list, date_col: str = "snapshot_date") -> DataFrame:
    """Per pair of consecutive delivery dates of one table: how the second differs.

    verdict: only_left or only_right when one date delivered nothing,
    identical when the rows are the same multiset (file position ignored),
    formatting_changed when they differ only in surrounding blanks, else
    rows_changed with the number of rows removed and added.
    """
    raw_json = F.to_json(F.struct(*[F.col(c) for c in raw_cols]))
    trimmed_json = F.to_json(F.struct(*[P.trim_text(c).alias(c) for c in raw_cols]))
    dates = rows.select(F.col(date_col).alias("d")).distinct()
    span = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    # Every day but the last starts a pair with the following day.
    pairs = span.where(F.col("lo") < F.col("hi")).select(
        F.explode(F.sequence("lo", F.date_sub("hi", 1))).alias("left_date")
    ).withColumn("right_date", F.date_add("left_date", 1))

    def side_counts(json_col, name):
        c = rows.select(F.col(date_col).alias("d"), json_col.alias("v")).groupBy("d", "v").agg(F.count("*").alias("n"))
        left = c.select(F.col("d").alias("left_date"), "v", F.col("n").alias("ln"))
        right = c.select(F.date_sub("d", 1).alias("left_date"), "v", F.col("n").alias("rn"))
        j = left.join(right, ["left_date", "v"], "full").select(
            "left_date", F.coalesce("ln", F.lit(0)).alias("ln"), F.coalesce("rn", F.lit(0)).alias("rn")
        )
        return j.groupBy("left_date").agg(
            F.sum(F.greatest(F.col("ln") - F.col("rn"), F.lit(0))).alias(f"{name}_removed"),
            F.sum(F.greatest(F.col("rn") - F.col("ln"), F.lit(0))).alias(f"{name}_added"),
            F.sum("ln").alias(f"{name}_left_rows"),
            F.sum("rn").alias(f"{name}_right_rows"),
        )

    raw = side_counts(raw_json, "raw")
    trimmed = side_counts(trimmed_json, "trim")
    j = pairs.join(raw, "left_date", "left").join(trimmed, "left_date", "left")
    left_rows = F.coalesce("raw_left_rows", F.lit(0))
    right_rows = F.coalesce("raw_right_rows", F.lit(0))
    verdict = (
        F.when((left_rows > 0) & (right_rows == 0), "only_left")
        .when((left_rows == 0) & (right_rows > 0), "only_right")
        .when((F.col("raw_removed") == 0) & (F.col("raw_added") == 0), "identical")
        .when((F.col("trim_removed") == 0) & (F.col("trim_added") == 0), "formatting_changed")
        .otherwise("rows_changed")
    )
    return j.where((left_rows > 0) | (right_rows > 0)).select(
        "left_date", "right_date", verdict.alias("verdict"), left_rows.cast("bigint").alias("left_rows"),
        right_rows.cast("bigint").alias("right_rows"), F.coalesce("trim_removed", F.lit(0)).cast("bigint").alias("rows_removed"),
        F.coalesce("trim_added", F.lit(0)).cast("bigint").alias("rows_added"),
    )


def diff_files(files: DataFrame, left: str, right: str) -> DataFrame:
    """Verdict per file of two deliveries of a folder, with the rows that went and came.

    ``files`` has ``path`` and ``content``; paths start with the delivery's name,
    ``left`` or ``right``.  In order: only_left, only_right, identical (byte for
    byte), headers_changed, rows_changed, else formatting_changed: the files differ
    only in row order, line ends, a byte-order mark or blank fields at the end of
    rows.  Only files that are not identical are split into rows.
    """
    side = F.substring_index("path", "/", 1)
    rows = files.select(F.expr("substr(path, instr(path, '/') + 1)").alias("file"), side.alias("side"), "content").where(side.isin(left, right))
    per_file = rows.groupBy("file").agg(
        F.bool_or(F.col("side") == left).alias("has_left"), F.bool_or(F.col("side") == right).alias("has_right"),
        F.count_distinct(F.sha2("content", 256)).alias("versions"),
    )
    changed = per_file.where(F.col("has_left") & F.col("has_right") & (F.col("versions") > 1)).select("file")
    text = F.regexp_replace(F.decode("content", "UTF-8"), "^\ufeff", "")
    lines = rows.join(changed, "file", "left_semi").select("file", "side", F.posexplode(F.split(text, r"\r?\n")).alias("at", "line"))
    lines = lines.withColumn("line", F.regexp_replace("line", r"[\s|]+$", "")).where(F.col("line") != "")
    # Rows are compared as a multiset; position 0 keeps the header apart.
    counts = lines.groupBy("file", (F.col("at") == 0).alias("header"), "line").agg(
        F.count_if(F.col("side") == left).alias("l"), F.count_if(F.col("side") == right).alias("r")
    )
    removed, added = F.greatest(F.col("l") - F.col("r"), F.lit(0)), F.greatest(F.col("r") - F.col("l"), F.lit(0))
    body = ~F.col("header")
    changes = counts.groupBy("file").agg(
        F.bool_or(F.col("header") & (F.col("l") != F.col("r"))).alias("new_header"),
        F.sum(F.when(body, removed)).alias("rows_removed"), F.sum(F.when(body, added)).alias("rows_added"),
    )
    n = {c: F.coalesce(c, F.lit(0)) for c in ("rows_removed", "rows_added")}
    verdict = (
        F.when(~F.col("has_right"), "only_left").when(~F.col("has_left"), "only_right").when(F.col("versions") == 1, "identical")
        .when(F.col("new_header"), "headers_changed").when(n["rows_removed"] + n["rows_added"] > 0, "rows_changed").otherwise("formatting_changed")
    )
    return per_file.join(changes, "file", "left").select("file", verdict.alias("verdict"), *[v.alias(c) for c, v in n.items()])
