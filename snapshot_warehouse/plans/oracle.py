"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant is one query over the warehouse tables registered as views
under their own names (feed_files, return_rows, provider_dim, month_dim).
They are written as plain set logic, independent of the Spark plans, and
the tests compare both on the shared tables.
"""

from __future__ import annotations

from .. import spec

# White space stripped from both ends, as one DuckDB string of characters.
_WS = " || ".join(f"chr({ord(c)})" for c in spec.WHITESPACE_CHARS)
_MONTHS = ", ".join(f"'{m.lower()}'" for m in spec.MONTH_NAMES)
_SOURCE_HEADERS = ", ".join("'" + h.lower().replace("'", "''") + "'" for h in spec.SOURCE_HEADERS)


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _is_total(p: str) -> str:
    return f"coalesce(upper({_strip(p)}) = 'TOTAL', false)"


def _month_of(p: str) -> str:
    rest = f"(case when strpos({p}, '-') > 0 then substr({p}, strpos({p}, '-') + 1) end)"
    name = f"lower(split_part({rest}, '-', 1))"
    return (f"(case when regexp_full_match(lower({rest}), '({_MONTHS.replace(chr(39), '').replace(', ', '|')})-[0-9]{{4}}') "
            f"then right({rest}, 4) || '-' || lpad(list_position([{_MONTHS}], {name})::varchar, 2, '0') end)")


def _number(x: str) -> str:
    g = f"regexp_extract({_strip(x)}, '^([0-9]+|[0-9]{{1,3}}(?:,[0-9]{{3}})+)(?:\\.0)?$', 1)"
    return f"(case when {g} <> '' then try_cast(replace({g}, ',', '') as bigint) end)"


def _sum0(cols: list[str]) -> str:
    return " + ".join(f"coalesce({_number(c)}, 0)" for c in cols)


CSV_FILES = "select * from feed_files where ends_with(file_name, '.csv')"
CSV_LINES = f"select distinct * from return_rows where file_id in (select file_id from ({CSV_FILES}))"

FILE_CHECKS = f"""
with f as ({CSV_FILES}),
l as ({CSV_LINES}),
tot as (select file_id, count(*) filter (where {_is_total('period')}) as totals_lines,
               count(distinct period) filter (where not {_is_total('period')})
               + max(case when period is null and not {_is_total('period')} then 1 else 0 end) as periods,
               max(period) filter (where not {_is_total('period')}) as any_period,
               max(greatest({", ".join(f"coalesce(length({c}), 0) - {n}" for _, c, n in spec.SOURCE_COLUMNS)})) as over
        from l group by file_id),
c as (select f.file_id, f.feed, f.file_name, substr(f.file_name, 1, length(f.file_name) - 4) as claimed_month,
             coalesce(list_bool_and(list_transform(f.header, lambda h: list_contains([{_SOURCE_HEADERS}], lower(h)))), true)
               as headers_ok,
             coalesce(tot.totals_lines, 0) as totals_lines, coalesce(tot.periods, 0) as periods,
             case when coalesce(tot.periods, 0) = 1 then tot.any_period end as period,
             coalesce(tot.over, 0) as over
      from f left join tot using (file_id)),
checked as (select *, {_month_of('period')} as report_month from c)
"""

ACCEPTED = f"""{FILE_CHECKS},
accepted as (select * from checked where headers_ok and totals_lines = 1 and periods = 1
             and report_month is not null and report_month = claimed_month and over <= 0)
"""

STAGED = f"""{ACCEPTED},
staged as (select l.file_id, l.line_no, a.feed, {", ".join("l." + c for c in spec.COLUMNS)}, a.report_month
           from l join accepted a using (file_id) where not {_is_total('l.period')})
"""

CHECK_TOTAL_ROW_SQL = f"""{FILE_CHECKS}
select file_id, totals_lines::bigint as totals_lines from checked where totals_lines <> 1"""

CHECK_SINGLE_PERIOD_SQL = f"""{FILE_CHECKS}
select file_id, periods::bigint as periods from checked where periods <> 1"""

DERIVE_REPORT_MONTH_SQL = f"""{FILE_CHECKS}
select file_id, period, report_month from checked where periods = 1 and period is not null"""

CHECK_CLAIMED_MONTH_SQL = f"""{FILE_CHECKS}
select file_id, report_month, claimed_month from checked
where report_month is not null and report_month <> claimed_month"""

STAGE_FEED_FILES_SQL = f"""{STAGED}
select * from staged"""

LIST_SNAPSHOTS_SQL = f"""
select feed, file_id, file_name,
       (row_number() over (partition by feed order by encode(file_name), file_id) - 1)::int as snap_idx
from ({CSV_FILES})"""

CLAIMED_MONTHS_SQL = f"""
select file_id, feed, file_name, substr(file_name, 1, length(file_name) - 4) as claimed_month,
       regexp_full_match(substr(file_name, 1, length(file_name) - 4), '[0-9]{{4}}-(0[1-9]|1[0-2])') as well_formed
from ({CSV_FILES})"""

LANDING_DUPLICATES_SQL = """
select file_id, line_no, count(*)::bigint as copies from return_rows group by file_id, line_no having count(*) > 1"""

DROP_TOTAL_ROWS_SQL = f"""
select file_id, line_no, period, org_code from ({CSV_LINES}) where not {_is_total('period')}"""

LATE_DELIVERIES_SQL = f"""
with f as ({CSV_FILES})
select a.feed, a.file_id, a.file_name, a.delivered_at, count(*)::bigint as overtaking_files
from f a join f b on a.feed = b.feed and encode(b.file_name) > encode(a.file_name) and b.delivered_at < a.delivered_at
group by a.feed, a.file_id, a.file_name, a.delivered_at"""

CURRENT_BY_PARENT_SQL = """
select parent_org, count(*)::bigint as providers from provider_dim where is_current group by parent_org"""

PROVIDER_AS_OF_SQL = """
select m.month_start, d.org_code, d.provider_key, d.org_name, d.parent_org, d.reason_status
from month_dim m join provider_dim d on d.valid_from <= m.month_start and m.month_start < d.valid_to"""

DUPLICATE_CODES_SQL = f"""{STAGED}
select report_month, lower(rtrim(org_code)) as code_key, count(*)::bigint as n from staged
where org_code is not null group by 1, 2 having count(*) > 1"""

FEED_MONTH_COUNTS_SQL = f"""{STAGED}
select feed, report_month, count(distinct file_id)::bigint as files, count(*)::bigint as lines,
       count(distinct lower(rtrim(org_code)))::bigint as providers
from staged group by feed, report_month"""

FOUR_HOUR_PERFORMANCE_SQL = f"""{STAGED}
, pm as (select lower(rtrim(org_code)) as code_key, report_month,
                sum({_sum0(spec.ATTENDANCES)})::bigint as attendances, sum({_sum0(spec.OVER_4H)})::bigint as over4h
         from staged where org_code is not null group by 1, 2)
select code_key, report_month, attendances, over4h,
       case when attendances <> 0 then 1 - over4h / attendances end::double as within_4h_share from pm"""

PARENT_MONTH_TOTALS_SQL = f"""{STAGED}
, p as (select report_month, parent_org, sum({_sum0(spec.ATTENDANCES)})::bigint as attendances,
               sum({_sum0(spec.OVER_4H)})::bigint as over4h, sum({_sum0(spec.ADMISSIONS)})::bigint as admissions,
               sum({_sum0(spec.WAITS_12H)})::bigint as waits_12h
        from staged group by report_month, parent_org)
select report_month, 'parent' as level, parent_org, attendances, over4h, admissions, waits_12h from p
union all
select report_month, 'all', null, sum(attendances)::bigint, sum(over4h)::bigint, sum(admissions)::bigint,
       sum(waits_12h)::bigint from p group by report_month"""

TOP_WAITS_PER_MONTH_SQL = f"""{STAGED}
, pm as (select lower(rtrim(org_code)) as code_key, report_month, sum({_sum0(spec.WAITS_12H)})::bigint as waits
         from staged where org_code is not null group by 1, 2),
r as (select report_month, row_number() over (partition by report_month order by waits desc, encode(code_key))::int
             as rank, code_key, waits from pm)
select * from r where rank <= 10"""

MONTH_ROWS_SQL = f"""{STAGED}
, m as (select distinct strptime(report_month || '-01', '%Y-%m-%d')::date as month_start from staged)
select month_start, (year(month_start) * 12 + month(month_start))::int as month_sequence,
       year(month_start)::int as calendar_year, month(month_start)::int as month_number,
       monthname(month_start) as month_name from m"""


def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL."""
    return {
        "check_total_row": CHECK_TOTAL_ROW_SQL,
        "check_single_period": CHECK_SINGLE_PERIOD_SQL,
        "derive_report_month": DERIVE_REPORT_MONTH_SQL,
        "check_claimed_month": CHECK_CLAIMED_MONTH_SQL,
        "stage_feed_files": STAGE_FEED_FILES_SQL,
        "list_snapshots": LIST_SNAPSHOTS_SQL,
        "claimed_months": CLAIMED_MONTHS_SQL,
        "landing_duplicates": LANDING_DUPLICATES_SQL,
        "drop_total_rows": DROP_TOTAL_ROWS_SQL,
        "late_deliveries": LATE_DELIVERIES_SQL,
        "duplicate_codes": DUPLICATE_CODES_SQL,
        "month_rows": MONTH_ROWS_SQL,
    }
