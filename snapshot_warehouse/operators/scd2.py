"""Type-2 provider dimension: the seven moves of a monthly load, and the
full history built without a month-by-month loop.

A month M is applied per business key, against its state before M:

* current and present, name or parent differs: close at M, open 'Attribute change';
* current and present, equal: last seen becomes M (stored text stays);
* current and absent, last seen two or more calendar months before M: close at M;
* no current version and present: open 'Reappeared' if the key has any
  version, else 'New provider'.

Opening sets valid_from = last_seen_month = M, valid_to = 9999-12-31.  Keys and
attributes compare lower-cased with trailing spaces removed (``exact=True``
compares them as they are); null differs from '' and two nulls are equal.

Plan shape: one full outer join of the current versions with the batch on
the key labels every key with its move; the moves are filters of that one
labelled table.  The multi-month fold is one window per key over its
presences in month order, then one aggregate per version.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import spec
from ..functions.months import month_seq, month_start
from ..functions.text import compare_key, differs
from ..session import send_if_short, store
from .keys import assign_dense_keys

OPEN_END_DATE = _dt.date(9999, 12, 31)


def _open_end() -> Column:
    return F.lit(OPEN_END_DATE)
_REASON_RANK = {r: i for i, r in enumerate(spec.REASON_ORDER)}


def _reason_rank(c: Column) -> Column:
    out = F.lit(None).cast("int")
    for r, i in _REASON_RANK.items():
        out = F.when(c == r, F.lit(i)).otherwise(out)
    return out


def _keyed(df: DataFrame, exact: bool) -> DataFrame:
    return df.withColumns({
        "code_key": compare_key("org_code", exact),
        "name_k": compare_key("org_name", exact),
        "parent_k": compare_key("parent_org", exact),
    })


# ---------------------------------------------------------------- batches

def batch_month(staged: DataFrame) -> _dt.date:
    """The single month a staging table holds, as its first day.

    Raises ``ValueError`` when staging is empty or holds several months; at most
    two values reach the driver.
    """
    months = [r[0] for r in staged.select("report_month").distinct().limit(2).collect()]
    if len(months) != 1 or months[0] is None:
        raise ValueError(f"staging must hold exactly one report month, found {months}")
    return _dt.date(int(months[0][:4]), int(months[0][5:7]), 1)


def batch_rejections(staged: DataFrame, exact: bool = False) -> DataFrame:
    """Staged files a month's batch refuses: a line with a null code or name,
    or a code that occurs on two lines of the month.  (report_month, file_id, reason)."""
    k = staged.select("file_id", "report_month", "org_code", "org_name",
                      compare_key("org_code", exact).alias("code_key"))
    nulls = (k.filter(F.col("org_code").isNull() | F.col("org_name").isNull())
             .select("report_month", "file_id", F.lit("null code or name").alias("reason")))
    # While they are few, the lines are not shuffled to find them.
    dup_keys = store(k.filter(F.col("code_key").isNotNull()).groupBy("report_month", "code_key")
                     .agg(F.count("*").alias("n")).filter(F.col("n") > 1).drop("n"), "duplicate-codes")
    dups = (k.join(send_if_short(dup_keys), ["report_month", "code_key"], "left_semi")
            .select("report_month", "file_id", F.lit("duplicate code").alias("reason")))
    return nulls.unionByName(dups).distinct()


def accepted_lines(staged: DataFrame, rejections: DataFrame) -> DataFrame:
    """Staged lines without those of the files in ``rejections``, a stored list."""
    return staged.join(send_if_short(rejections.select("report_month", "file_id")), ["report_month", "file_id"], "left_anti")


def batch_lines(staged: DataFrame, exact: bool = False, rejections: DataFrame | None = None) -> DataFrame:
    """Accepted batch lines of every staged month: one per key and month.

    ``rejections`` are the staged files' ``batch_rejections``, where a caller has them.
    Columns: month_start, code_key, org_code, parent_org, org_name, name_k, parent_k.
    """
    ok = accepted_lines(staged, store(batch_rejections(staged, exact), "rejections") if rejections is None else rejections)
    return _keyed(ok.select(month_start(F.col("report_month")).alias("month_start"),
                            "org_code", "parent_org", "org_name"), exact)


# ------------------------------------------------------------- one month

@dataclass
class MonthLoad:
    """The labelled join of one month and the moves derived from it."""

    labelled: DataFrame
    month: _dt.date
    base_key: int

    def _month(self) -> Column:
        return F.lit(self.month)

    def changed_providers(self) -> DataFrame:
        return self.labelled.filter(F.col("action") == "change").select("org_code", "provider_key")

    def close_changed(self) -> DataFrame:
        return (self.labelled.filter(F.col("action") == "change")
                .select("provider_key", "org_code", "valid_from", self._month().alias("valid_to"),
                        F.lit(False).alias("is_current"), "last_seen_month"))

    def _opened(self, action: str, reason: str) -> DataFrame:
        return (self.labelled.filter(F.col("action") == action)
                .select(F.col("b_org_code").alias("org_code"), F.col("b_parent_org").alias("parent_org"),
                        F.col("b_org_name").alias("org_name"), self._month().alias("valid_from"),
                        _open_end().alias("valid_to"), F.lit(True).alias("is_current"),
                        F.lit(reason).alias("reason_status"), self._month().alias("last_seen_month")))

    def open_changed(self) -> DataFrame:
        return self._opened("change", spec.REASON_CHANGE)

    def new(self) -> DataFrame:
        return self._opened("new", spec.REASON_NEW)

    def reappeared(self) -> DataFrame:
        return self._opened("reappeared", spec.REASON_REAPPEARED)

    def close_absent(self) -> DataFrame:
        return (self.labelled.filter(F.col("action") == "close_absent")
                .select("provider_key", "org_code", "valid_from", self._month().alias("valid_to"),
                        F.lit(False).alias("is_current"), "last_seen_month"))

    def touch(self) -> DataFrame:
        return (self.labelled.filter(F.col("action") == "touch")
                .select("provider_key", "org_code", "valid_from", "valid_to", "is_current",
                        self._month().alias("last_seen_month")))

    def opened(self) -> DataFrame:
        return self.open_changed().unionByName(self.new()).unionByName(self.reappeared())

    def assign_keys(self) -> DataFrame:
        """Versions opened this month with new keys: changes, then new, then reappeared."""
        o = self.opened().withColumn("_rank", _reason_rank(F.col("reason_status")))
        return assign_dense_keys(o, ["_rank"], "org_code", self.base_key).drop("_rank")

    def counts(self) -> DataFrame:
        """Rows each move affects, as one metrics row."""
        a = F.col("action")
        return self.labelled.agg(
            F.count_if(F.col("b_org_code").isNotNull()).alias("staged"),
            F.count_if(a == "change").alias("changed"), F.count_if(a == "new").alias("new"),
            F.count_if(a == "reappeared").alias("reappeared"),
            F.count_if(a == "close_absent").alias("closed_absent"),
            F.count_if(a == "touch").alias("touched"),
        ).select(self._month().alias("month_start"), "*")

    def new_dimension(self, dim: DataFrame, load_ts: _dt.datetime) -> DataFrame:
        """The dimension after the month: untouched rows, updated current rows, opened versions."""
        lab = self.labelled.filter(F.col("provider_key").isNotNull())
        m = self._month()
        act = F.col("action")
        closing = act.isin("change", "close_absent")
        updated = lab.select(
            "provider_key", "org_code", "parent_org", "org_name", "valid_from",
            F.when(closing, m).otherwise(F.col("valid_to")).alias("valid_to"),
            F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
            "reason_status", "load_timestamp",
            F.when(act == "touch", m).otherwise(F.col("last_seen_month")).alias("last_seen_month"))
        untouched = dim.filter(~F.col("is_current")).select(*spec.DIM_COLUMNS)
        opened = self.assign_keys().withColumn("load_timestamp", F.lit(load_ts).cast("timestamp"))
        return (untouched.unionByName(updated.select(*spec.DIM_COLUMNS))
                .unionByName(opened.select(*spec.DIM_COLUMNS)))


def label_month(dim: DataFrame, batch: DataFrame, month: _dt.date, exact: bool = False,
                absent_months: int = spec.ABSENT_MONTHS, base_key: int | None = None) -> MonthLoad:
    """Join the current versions with month ``month``'s batch and label each key's move.

    ``batch`` holds one accepted line per key (``batch_lines`` for that month).
    """
    d = _keyed(dim, exact)
    cur = d.filter(F.col("is_current")).select(*spec.DIM_COLUMNS, "code_key",
                                               F.col("name_k").alias("d_name_k"),
                                               F.col("parent_k").alias("d_parent_k"))
    hist = d.filter(~F.col("is_current")).select("code_key").distinct().withColumn("has_hist", F.lit(True))
    b = batch.select("code_key", F.col("org_code").alias("b_org_code"),
                     F.col("parent_org").alias("b_parent_org"), F.col("org_name").alias("b_org_name"),
                     F.col("name_k").alias("b_name_k"), F.col("parent_k").alias("b_parent_k"))
    j = cur.join(b, "code_key", "full_outer").join(hist, "code_key", "left")
    m = F.lit(month)
    in_cur = F.col("provider_key").isNotNull()
    in_batch = F.col("b_org_code").isNotNull()
    changed = differs(F.col("d_name_k"), F.col("b_name_k")) | differs(F.col("d_parent_k"), F.col("b_parent_k"))
    gap = month_seq(m) - month_seq(F.col("last_seen_month"))
    action = (F.when(in_cur & in_batch & changed, F.lit("change"))
              .when(in_cur & in_batch & (F.col("last_seen_month") != m), F.lit("touch"))
              .when(in_cur & in_batch, F.lit("same"))
              .when(in_cur & (gap >= absent_months), F.lit("close_absent"))
              .when(in_cur, F.lit("keep"))
              .when(F.coalesce(F.col("has_hist"), F.lit(False)), F.lit("reappeared"))
              .otherwise(F.lit("new")))
    labelled = j.withColumn("action", action)
    if base_key is None:
        base_key = dim.agg(F.max("provider_key")).first()[0] or 0
    return MonthLoad(labelled, month, int(base_key))


# ------------------------------------------------------- many months at once

def _close_month(seq: Column, calendar_seqs: list[int], absent_months: int) -> Column:
    """First applied month at least ``absent_months`` calendar months after ``seq``, or null.

    Looked up in a list of the answers for every month from the first that has one of its own.
    """
    if not calendar_seqs:
        return F.lit(None).cast("int")
    first, last = min(calendar_seqs) - absent_months, max(calendar_seqs) - absent_months
    answers = [min(c for c in calendar_seqs if c >= s + absent_months) for s in range(first, last + 1)]
    return F.when(seq.isNotNull(), F.get(F.array(*map(F.lit, answers)), F.greatest(seq - first, F.lit(0)).cast("int")))


def _seq_to_date(seq: Column) -> Column:
    return F.make_date(F.floor((seq - 1) / 12).cast("int"), (F.pmod(seq - 1, F.lit(12)) + 1).cast("int"), F.lit(1))


def fold_months(batch: DataFrame, calendar: list[_dt.date], dim: DataFrame | None = None,
                exact: bool = False, absent_months: int = spec.ABSENT_MONTHS) -> DataFrame:
    """Apply every calendar month in order, as the monthly load does, in one pass.

    ``batch`` holds accepted lines (``batch_lines``) of the calendar months;
    ``calendar`` lists the applied months (months whose batch is empty still
    count, for absence); ``dim`` is the dimension before the first of them,
    whose months must all precede the calendar.  Returns one row per version
    touched by the fold, existing current versions included, with columns
    provider_key (null for new versions), the dimension's columns, and
    ``code_key`` and ``opened`` (true for versions opened by the fold).
    """
    seqs = sorted({d.year * 12 + d.month for d in calendar})
    rows = batch.select(
        "code_key", "org_code", "parent_org", "org_name",
        month_seq(F.col("month_start")).alias("seq"),
        F.lit(False).alias("is_existing"), F.lit(None).cast("bigint").alias("provider_key"),
        F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("string").alias("reason_status"),
        F.lit(None).cast("timestamp").alias("load_timestamp"))
    hist = None
    if dim is not None:
        d = _keyed(dim, exact)
        existing = d.filter(F.col("is_current")).select(
            "code_key", "org_code", "parent_org", "org_name",
            month_seq(F.col("last_seen_month")).alias("seq"), F.lit(True).alias("is_existing"),
            "provider_key", "valid_from", "reason_status", "load_timestamp")
        rows = existing.unionByName(rows)
        hist = d.select("code_key").distinct().withColumn("has_hist", F.lit(True))
    if hist is not None:
        rows = rows.join(hist, "code_key", "left")
    else:
        rows = rows.withColumn("has_hist", F.lit(None).cast("boolean"))
    # Compared forms are made after the join, so that its shuffle carries each text once.
    rows = rows.withColumns({"name_k": compare_key("org_name", exact), "parent_k": compare_key("parent_org", exact)})
    w = Window.partitionBy("code_key").orderBy("seq", F.col("is_existing").desc())
    close = _close_month(F.col("seq"), seqs, absent_months)
    nxt = F.lead("seq").over(w)
    r = rows.select("*", close.alias("close_seq"), nxt.alias("next_seq"),
                    F.lag("name_k").over(w).alias("p_name_k"), F.lag("parent_k").over(w).alias("p_parent_k"),
                    F.lag("seq").over(w).alias("p_seq"))
    lapsed = F.col("close_seq").isNotNull() & (F.col("next_seq").isNull() | (F.col("next_seq") > F.col("close_seq")))
    r = r.withColumn("lapsed", lapsed)
    prev_lapsed = F.lag("lapsed").over(w)
    reason = (F.when(F.col("is_existing"), F.col("reason_status"))
              .when(F.col("p_seq").isNull(),
                    F.when(F.coalesce(F.col("has_hist"), F.lit(False)), F.lit(spec.REASON_REAPPEARED))
                    .otherwise(F.lit(spec.REASON_NEW)))
              .when(prev_lapsed, F.lit(spec.REASON_REAPPEARED))
              .when(differs(F.col("name_k"), F.col("p_name_k")) | differs(F.col("parent_k"), F.col("p_parent_k")),
                    F.lit(spec.REASON_CHANGE)))
    r = r.withColumn("open_reason", reason)
    ver = F.sum(F.when(F.col("open_reason").isNotNull(), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    r = r.withColumn("ver", ver)
    first = F.min(F.struct("seq", "is_existing", "provider_key", "org_code", "parent_org", "org_name",
                           "valid_from", "open_reason", "load_timestamp"))
    last = F.max(F.struct("seq", "lapsed", "close_seq", "next_seq"))
    # Months the version's key was present in (at most the number of months).
    v = r.groupBy("code_key", "ver").agg(first.alias("f"), last.alias("l"), F.collect_list("seq").alias("seen"))
    valid_to = (F.when(F.col("l.lapsed"), _seq_to_date(F.col("l.close_seq")))
                .when(F.col("l.next_seq").isNotNull(), _seq_to_date(F.col("l.next_seq")))
                .otherwise(_open_end()))
    return v.select(
        F.col("f.provider_key").alias("provider_key"), F.col("f.org_code").alias("org_code"),
        F.col("f.parent_org").alias("parent_org"), F.col("f.org_name").alias("org_name"),
        F.coalesce(F.col("f.valid_from"), _seq_to_date(F.col("f.seq"))).alias("valid_from"),
        valid_to.alias("valid_to"), (valid_to == _open_end()).alias("is_current"),
        F.col("f.open_reason").alias("reason_status"), F.col("f.load_timestamp").alias("load_timestamp"),
        _seq_to_date(F.col("l.seq")).alias("last_seen_month"),
        "code_key", (~F.col("f.is_existing")).alias("opened"), "seen")


def history(staged: DataFrame, exact: bool = False, absent_months: int = spec.ABSENT_MONTHS) -> DataFrame:
    """The provider dimension built from nothing by applying every staged month in order."""
    months = [r[0] for r in staged.select(month_start(F.col("report_month"))).distinct().collect()]
    batch = batch_lines(staged, exact)
    v = fold_months(batch, months, None, exact, absent_months)
    return v.select("org_code", "parent_org", "org_name", "valid_from", "valid_to", "is_current",
                    "reason_status", "last_seen_month")


@dataclass
class CatchUp:
    """A catch-up load: the new dimension and what produced it."""

    dimension: DataFrame
    months: list
    batch: DataFrame | None
    fold: DataFrame | None
    untouched: DataFrame | None = None
    versions: DataFrame | None = None
    rejections: DataFrame | None = None

    def dimension_after(self, month: _dt.date) -> DataFrame:
        """The dimension as it stood right after ``month`` was applied."""
        seq = month.year * 12 + month.month
        m = F.lit(month)
        v = self.versions.filter(F.col("valid_from") <= m)
        closed = F.col("valid_to") <= m
        last = F.array_max(F.filter(F.col("seen"), lambda x: x <= seq))
        return self.untouched.unionByName(v.select(
            "provider_key", "org_code", "parent_org", "org_name", "valid_from",
            F.when(closed, F.col("valid_to")).otherwise(_open_end()).alias("valid_to"),
            (~closed).alias("is_current"), "reason_status", "load_timestamp",
            _seq_to_date(last).alias("last_seen_month")).select(*spec.DIM_COLUMNS))


def catch_up(dim: DataFrame, month_dim: DataFrame, staged: DataFrame, load_ts: _dt.datetime,
             exact: bool = False, absent_months: int = spec.ABSENT_MONTHS):
    """Apply every staged month later than the latest loaded one, oldest first.

    Returns (new dimension, applied months, batch lines of those months, fold rows).
    """
    c = catch_up_load(dim, month_dim, staged, load_ts, exact, absent_months)
    return c.dimension, c.months, c.batch, c.fold


def catch_up_load(dim: DataFrame, month_dim: DataFrame, staged: DataFrame, load_ts: _dt.datetime,
                  exact: bool = False, absent_months: int = spec.ABSENT_MONTHS) -> CatchUp:
    """``catch_up`` with the parts needed to rebuild the dimension after each month."""
    latest = month_dim.agg(F.max("month_start")).first()[0]
    staged_months = sorted(r[0] for r in staged.select(month_start(F.col("report_month"))).distinct().collect())
    months = [m for m in staged_months if latest is None or m > latest]
    if not months:
        return CatchUp(dim.select(*spec.DIM_COLUMNS), [], None, None)
    pending = staged.filter(month_start(F.col("report_month")) > F.lit(latest)) if latest else staged
    # The batch and the fold each feed several outputs (dimension, counts,
    # facts), so both are computed once and stored.
    rejections = store(batch_rejections(pending, exact), "rejections")
    batch = store(batch_lines(pending, exact, rejections), "batch")
    v = store(fold_months(batch, months, dim, exact, absent_months), "fold")
    base = dim.agg(F.max("provider_key")).first()[0] or 0
    opened = v.filter("opened").withColumn("_rank", _reason_rank(F.col("reason_status")))
    keyed = (assign_dense_keys(opened.drop("provider_key"), ["valid_from", "_rank"], "code_key", int(base))
             .withColumn("load_timestamp", F.lit(load_ts).cast("timestamp")).drop("_rank"))
    carried = v.filter(~F.col("opened"))
    untouched = dim.filter(~F.col("is_current")).select(*spec.DIM_COLUMNS)
    versions = carried.select(*spec.DIM_COLUMNS, "seen").unionByName(keyed.select(*spec.DIM_COLUMNS, "seen"))
    out = untouched.unionByName(versions.select(*spec.DIM_COLUMNS))
    return CatchUp(out, months, batch, v, untouched, versions, rejections)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def fold_counts(fold: DataFrame, batch: DataFrame, months: list[_dt.date]) -> DataFrame:
    """Per applied month: staged lines and the rows each move affected."""
    spark = batch.sparkSession
    cal = spark.createDataFrame([(m,) for m in months], "month_start date")
    staged = batch.groupBy("month_start").agg(F.count("*").alias("staged"))
    opened = (fold.filter("opened").groupBy(F.col("valid_from").alias("month_start")).agg(
        F.count_if(F.col("reason_status") == spec.REASON_CHANGE).alias("changed"),
        F.count_if(F.col("reason_status") == spec.REASON_NEW).alias("new"),
        F.count_if(F.col("reason_status") == spec.REASON_REAPPEARED).alias("reappeared")))
    # A version closed by absence ends on a month with no presence of its key at that month.
    closed = fold.filter(~F.col("is_current")).select("code_key", F.col("valid_to").alias("month_start"))
    reopened = fold.filter("opened").select("code_key", F.col("valid_from").alias("month_start"))
    absent = (closed.join(reopened, ["code_key", "month_start"], "left_anti")
              .groupBy("month_start").agg(F.count("*").alias("closed_absent")))
    presences = batch.groupBy("month_start").agg(F.count("*").alias("_present"))
    counts = (cal.join(staged, "month_start", "left").join(opened, "month_start", "left")
              .join(absent, "month_start", "left").join(presences, "month_start", "left"))
    return counts.select("month_start", _zero("staged").alias("staged"), _zero("changed").alias("changed"),
                         _zero("new").alias("new"), _zero("reappeared").alias("reappeared"),
                         _zero("closed_absent").alias("closed_absent"),
                         (_zero("_present") - _zero("changed") - _zero("new") - _zero("reappeared")).alias("touched"))
