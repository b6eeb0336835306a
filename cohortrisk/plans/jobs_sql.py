"""DuckDB statements stating what the jobs of :mod:`cohortrisk.plans.jobs` return.

They run over views named after the tables (``subjects``, ``adverse_events``,
``trial_arms``) and serve as independent checks of the Spark plans: the
counting is written the plain way (every pair of arms crossed with every
stratum, then filtered), not the way the Spark plans are shaped. The normal
tail uses the same series and continued fraction as
:mod:`cohortrisk.functions.normal`, folded with ``list_reduce``.

Statements exist only for jobs whose result is exact; approximate counts have
none.
"""

from __future__ import annotations

# Columns of the adverse event table, in order.
EVENT_COLUMNS = (
    "USUBJID, STUDYID, AESEQ, TRTA, TRTAN, AETERM, AEDECOD, AEPTCD, AEBODSYS, AESOCCD, "
    "AESEV, AESER, AEREL, AEOUT, AESTDTC, ASTDT, AENDT, TRTEMFL, LOADTS"
)
COMPARISON_COLUMNS = (
    "strata, eventN_comparison, eventN_ref, eventN_total, N_comparison, N_ref, N_total, "
    "pvalue, estimate, ref_grp, comp_grp, stat, logp"
)


def _tail(z: str) -> tuple[str, str]:
    series = f"list_reduce(range(30, 0, -1)::DOUBLE[], lambda t, k: 1 + {z} * {z} * t / (2 * k + 1), 1.0)"
    fraction = f"list_reduce(range(40, 0, -1)::DOUBLE[], lambda t, k: {z} + k / t, {z})"
    p_series = f"(1 - sqrt(2 / pi()) * exp(-{z} * {z} / 2) * {z} * {series})"
    p = f"CASE WHEN {z} < 3 THEN {p_series} ELSE sqrt(2 / pi()) * exp(-{z} * {z} / 2) / {fraction} END"
    logp = (
        f"CASE WHEN {z} < 3 THEN 0.0 - log10({p_series}) + 0.0 "
        f"ELSE ({z} * {z} / 2 + ln({fraction}) - 0.5 * ln(2 / pi())) / ln(10) END"
    )
    return p, logp


def _two_decimals(x: str) -> str:
    text = f"regexp_replace(regexp_replace(printf('%.2f', {x}), '0+$', ''), '\\.$', '')"
    return (
        f"CASE WHEN {x} IS NULL OR isnan({x}) THEN 'NaN' WHEN {x} = 'inf'::DOUBLE THEN 'Inf' "
        f"WHEN {x} = '-inf'::DOUBLE THEN '-Inf' WHEN {text} = '-0' THEN '0' ELSE {text} END"
    )


def _description(corrected: bool = False) -> str:
    label = "stat" if corrected else "'Risk Ratio'"
    ref_den = "N_ref" if corrected else "eventN_total"
    comp_den = "N_comparison" if corrected else "eventN_total"
    return (
        f"'Group:  ' || strata || '<br/>' || {label} || ': ' || {_two_decimals('estimate')} || '<br/>' || "
        f"'P Value: ' || {_two_decimals('pvalue')} || '<br/>' || "
        f"ref_grp || ': ' || eventN_ref || '/' || {ref_den} || '<br/>' || "
        f"comp_grp || ': ' || eventN_comparison || '/' || {comp_den} || '<br/>'"
    )


def comparison_sql(
    strata: str = "AEBODSYS",
    arm: str = "ARM",
    reference: str = "Placebo",
    measure: str = "RR",
    event_filter: str = "TRUE",
    group: str | None = None,
    comparison: str | None = None,
    events: str = "adverse_events",
    per_study: bool = False,
    by_cut: bool = False,
    prelude: str = "",
    corrected: bool = False,
) -> str:
    """Statement of a comparison table, with a leading ``grp`` column."""
    if by_cut:
        members = (
            f"SELECT DISTINCT c.cut_date AS grp, s.USUBJID AS sid, s.{arm} AS arm "
            f"FROM subjects s CROSS JOIN cuts c WHERE s.{arm} IS NOT NULL"
        )
        ev = (
            f"SELECT DISTINCT c.cut_date AS grp, e.USUBJID AS eid, e.{strata} AS strata FROM {events} e "
            f"JOIN cuts c ON CAST(e.LOADTS AS DATE) <= c.cut_date WHERE e.{strata} IS NOT NULL AND {event_filter}"
        )
        inc_on = "e.eid IS NOT DISTINCT FROM m.sid AND e.grp = m.grp"
    else:
        grp = group or "NULL::VARCHAR"
        group_filter = f"AND {group} IS NOT NULL" if group else ""
        members = (
            f"SELECT DISTINCT {grp} AS grp, USUBJID AS sid, {arm} AS arm FROM subjects "
            f"WHERE {arm} IS NOT NULL {group_filter}"
        )
        ev = (
            f"SELECT DISTINCT NULL AS grp, USUBJID AS eid, {strata} AS strata FROM {events} "
            f"WHERE {strata} IS NOT NULL AND {event_filter}"
        )
        inc_on = "e.eid IS NOT DISTINCT FROM m.sid"
    if per_study:
        refs = (
            "SELECT STUDYID AS grp, min(ARM) AS ref_grp FROM (SELECT DISTINCT STUDYID, ARMCD, ARM FROM trial_arms "
            "WHERE REFFL = 'Y') GROUP BY STUDYID HAVING count(*) = 1"
        )
    else:
        refs = f"SELECT DISTINCT grp, '{reference}' AS ref_grp FROM members"
    only = f"AND c.arm = '{comparison}'" if comparison else ""
    if measure == "RR":
        estimate = "CASE WHEN b = 0 AND a > 0 THEN 'inf'::DOUBLE WHEN b = 0 THEN NULL ELSE (da / dn1) / (db / dn0) END"
        numerator = "da - (da + db) * dn1 / (dn1 + dn0)"
        variance = "(da + db) * ((dn1 + dn0) - (da + db)) * dn1 * dn0 / ((dn1 + dn0) * (dn1 + dn0) * (dn1 + dn0 - 1))"
        stat = "Risk Ratio"
    else:
        estimate = "da / dn1 - db / dn0"
        numerator = "da / dn1 - db / dn0"
        variance = "da * (dn1 - da) / (dn1 * dn1 * dn1) + db * (dn0 - db) / (dn0 * dn0 * dn0)"
        stat = "Risk Difference"
    p, logp = _tail("z")
    pre = f"{prelude}," if prelude else ""
    return f"""
WITH {pre}
members AS ({members}),
sizes AS (SELECT grp, arm, count(*) AS n FROM members GROUP BY grp, arm),
refs AS ({refs}),
pairs AS (
  SELECT c.grp, r.ref_grp, c.arm AS comp_grp, c.n AS n1, rs.n AS n0
  FROM sizes c
  JOIN refs r ON r.grp IS NOT DISTINCT FROM c.grp
  JOIN sizes rs ON rs.grp IS NOT DISTINCT FROM c.grp AND rs.arm = r.ref_grp
  WHERE c.arm <> r.ref_grp {only}
),
ev AS ({ev}),
inc AS (
  SELECT m.grp, e.strata, m.arm, count(*) AS event
  FROM ev e JOIN members m ON {inc_on}
  GROUP BY m.grp, e.strata, m.arm
),
counts AS (
  SELECT p.grp, p.comp_grp, p.ref_grp, s.strata,
         CAST(coalesce(ic.event, 0) AS BIGINT) AS a, CAST(coalesce(ir.event, 0) AS BIGINT) AS b,
         CAST(p.n1 AS BIGINT) AS n1, CAST(p.n0 AS BIGINT) AS n0
  FROM pairs p
  JOIN (SELECT DISTINCT grp, strata FROM inc) s ON s.grp IS NOT DISTINCT FROM p.grp
  LEFT JOIN inc ic ON ic.grp IS NOT DISTINCT FROM p.grp AND ic.strata = s.strata AND ic.arm = p.comp_grp
  LEFT JOIN inc ir ON ir.grp IS NOT DISTINCT FROM p.grp AND ir.strata = s.strata AND ir.arm = p.ref_grp
  WHERE coalesce(ic.event, 0) + coalesce(ir.event, 0) > 0
),
doubles AS (
  SELECT *, a::DOUBLE AS da, b::DOUBLE AS db, n1::DOUBLE AS dn1, n0::DOUBLE AS dn0 FROM counts
),
tested AS (
  SELECT *, {estimate} AS estimate, {numerator} AS num, {variance} AS var FROM doubles
),
scored AS (
  SELECT *, CASE WHEN var > 0 THEN abs(num) / sqrt(var) END AS z FROM tested
),
measured AS (
  SELECT grp, strata, a AS eventN_comparison, b AS eventN_ref, a + b AS eventN_total,
         n1 AS N_comparison, n0 AS N_ref, n1 + n0 AS N_total,
         CASE WHEN var > 0 THEN {p} WHEN num <> 0 THEN 0.0 END AS pvalue,
         estimate, ref_grp, comp_grp, '{stat}' AS stat,
         CASE WHEN var > 0 THEN {logp} WHEN num <> 0 THEN 'inf'::DOUBLE END AS logp
  FROM scored
)
SELECT *, {_description(corrected)} AS tooltip FROM measured
"""


def _from(cmp: str, body: str) -> str:
    return f"WITH cmp AS ({cmp}) {body}"


ALL_ARMS_RR = comparison_sql()
ALL_ARMS_RD = comparison_sql(measure="RD")
ALL_ARMS_BY_TERM_RR = comparison_sql(strata="AEDECOD")
ALL_ARMS_BY_TERM_RD = comparison_sql(strata="AEDECOD", measure="RD")
ALL_ARMS_BY_VERBATIM_RR = comparison_sql(strata="AETERM")

FULL = f"SELECT {COMPARISON_COLUMNS}, tooltip FROM cmp"
MEASURES = "SELECT comp_grp, strata, eventN_comparison, eventN_ref, N_comparison, N_ref, estimate, pvalue FROM cmp"

CLASS_SQL = (
    "CASE WHEN pvalue < {p} AND estimate >= {e} THEN 'UP' "
    "WHEN pvalue < {p} AND estimate < {e} THEN 'DOWN' ELSE 'NO' END"
)


def point_table_sql(cmp: str, ecut: float = 1.0, highlight: str = "FALSE") -> str:
    """Statement of the plot points of a comparison statement."""
    cls = CLASS_SQL.format(p=0.05, e=ecut)
    return _from(
        cmp,
        f"""
, bounds AS (SELECT min(eventN_total) AS lo, max(eventN_total) AS hi FROM cmp),
classed AS (SELECT cmp.*, {cls} AS diffexp, lo, hi FROM cmp CROSS JOIN bounds)
SELECT comp_grp, strata, estimate, logp, pvalue, eventN_total, diffexp,
       CASE diffexp WHEN 'UP' THEN 'skyblue2' WHEN 'DOWN' THEN 'sienna2' ELSE 'grey' END AS fill,
       CASE WHEN {highlight} THEN 1.0 ELSE 0.7 END AS alpha,
       2 + 10 * sqrt(CASE WHEN hi > lo THEN (eventN_total - lo)::DOUBLE / (hi - lo) ELSE 0.5 END) AS size,
       -log10(0.05) AS p_line, {ecut}::DOUBLE AS e_line
FROM classed""",
    )


REGION = (
    "SELECT DISTINCT strata FROM cmp WHERE comp_grp = 'Zelvatide 20 mg' "
    "AND estimate BETWEEN 1.3 AND 5 AND logp BETWEEN 3 AND 1000"
)
NEAR = (
    "SELECT comp_grp, strata, estimate, logp, "
    "sqrt(((estimate - 1.2) * 50) ^ 2 + ((logp - 1.5) * 10) ^ 2) AS distance, tooltip FROM cmp "
    "WHERE comp_grp = 'Zelvatide 20 mg' AND isfinite(estimate) AND isfinite(logp)"
)
NEAREST_POINTS_SQL = _from(
    ALL_ARMS_RR,
    f""", near AS ({NEAR})
SELECT comp_grp, strata, estimate, logp, distance,
       CAST(row_number() OVER (ORDER BY distance, strata) AS INTEGER) AS rank, tooltip
FROM near WHERE distance <= 5""",
)

CURATED = (
    "curated AS (SELECT DISTINCT * EXCLUDE (latest) FROM (SELECT *, max(LOADTS) OVER "
    "(PARTITION BY USUBJID, AESEQ) AS latest FROM adverse_events) WHERE LOADTS = latest)"
)
CUTS = "cuts AS (SELECT DISTINCT CAST(LOADTS AS DATE) AS cut_date FROM adverse_events)"
BY_CUT = comparison_sql(by_cut=True, prelude=CUTS)
SUMMARY = (
    "SELECT (SELECT count(*) FROM listing) AS n_rows, (SELECT count(*) FROM sel) AS n_strata, "
    "CASE WHEN (SELECT count(*) FROM sel) = 1 THEN (SELECT min(strata) FROM sel) END AS stratum"
)
SUBJECT_INCIDENCE_SQL = """
SELECT e.strata, m.arm, count(*) AS event
FROM (SELECT DISTINCT USUBJID AS eid, AEBODSYS AS strata FROM adverse_events WHERE AEBODSYS IS NOT NULL) e
JOIN (SELECT DISTINCT USUBJID AS sid, ARM AS arm FROM subjects WHERE ARM IS NOT NULL) m
  ON e.eid IS NOT DISTINCT FROM m.sid
GROUP BY e.strata, m.arm"""

QUERY_SQL: dict[str, str] = {
    "mapped_events": "SELECT USUBJID AS subject_id, AEBODSYS AS body_system, AEDECOD AS preferred_term FROM adverse_events",
    "subject_arms": "SELECT USUBJID, ARM FROM subjects",
    "arm_filter": "SELECT USUBJID, ARM FROM subjects WHERE ARM IN ('Zelvatide 20 mg', 'Placebo')",
    "subject_event_join": (
        "SELECT s.USUBJID, s.ARM, e.STUDYID, e.AESEQ, e.TRTA, e.TRTAN, e.AETERM, e.AEDECOD, e.AEPTCD, "
        "e.AEBODSYS, e.AESOCCD, e.AESEV, e.AESER, e.AEREL, e.AEOUT, e.AESTDTC, e.ASTDT, e.AENDT, e.TRTEMFL, e.LOADTS "
        "FROM subjects s LEFT JOIN adverse_events e ON s.USUBJID IS NOT DISTINCT FROM e.USUBJID"
    ),
    "drop_missing_strata": (
        "SELECT s.USUBJID, s.ARM, e.AEBODSYS FROM subjects s JOIN adverse_events e "
        "ON s.USUBJID IS NOT DISTINCT FROM e.USUBJID WHERE s.ARM IS NOT NULL AND e.AEBODSYS IS NOT NULL"
    ),
    "comparison_arms": "SELECT DISTINCT ARM AS comp_grp FROM subjects WHERE ARM IS NOT NULL AND ARM <> 'Placebo'",
    "arm_sizes": (
        "SELECT ARM, count(*) AS N FROM (SELECT DISTINCT USUBJID, ARM FROM subjects WHERE ARM IS NOT NULL) GROUP BY ARM"
    ),
    "multi_arm_subjects": (
        "SELECT USUBJID, count(*) AS n_arms, list_sort(list(ARM)) AS arms FROM "
        "(SELECT DISTINCT USUBJID, ARM FROM subjects WHERE ARM IS NOT NULL) GROUP BY USUBJID HAVING count(*) >= 2"
    ),
    "subject_incidence": SUBJECT_INCIDENCE_SQL,
    "streaming_subject_incidence": SUBJECT_INCIDENCE_SQL,
    "incidence_pivot": f"""
WITH inc AS ({SUBJECT_INCIDENCE_SQL})
SELECT strata,
       CAST(sum(CASE WHEN arm = 'Zelvatide 20 mg' THEN event ELSE 0 END) AS BIGINT) AS eventN_comparison,
       CAST(sum(CASE WHEN arm = 'Placebo' THEN event ELSE 0 END) AS BIGINT) AS eventN_ref
FROM inc WHERE arm IN ('Zelvatide 20 mg', 'Placebo') GROUP BY strata""",
    "contingency_table": _from(
        ALL_ARMS_RR,
        "SELECT comp_grp, ref_grp, strata, eventN_comparison, eventN_ref, eventN_total, N_comparison, N_ref, N_total FROM cmp",
    ),
    "compare_all_arms": _from(ALL_ARMS_RR, FULL),
    "streaming_compare_all_arms": _from(ALL_ARMS_RR, FULL),
    "compare_all_arms_risk_difference": _from(ALL_ARMS_RD, FULL),
    "compare_two_arms": _from(comparison_sql(comparison="Zelvatide 20 mg"), FULL),
    "compare_two_arms_risk_difference": _from(comparison_sql(measure="RD", comparison="Zelvatide 20 mg"), FULL),
    "compare_by_body_system": _from(ALL_ARMS_RR, FULL),
    "compare_by_preferred_term": _from(ALL_ARMS_BY_TERM_RR, FULL),
    "compare_by_term_risk_difference": _from(ALL_ARMS_BY_TERM_RD, FULL),
    "compare_by_custom_stratum": _from(comparison_sql(strata="AESEV"), FULL),
    "compare_serious_events": _from(comparison_sql(event_filter="AESER = 'Y'"), FULL),
    "compare_treatment_emergent": _from(comparison_sql(event_filter="TRTEMFL = 'Y'"), FULL),
    "compare_related_events": _from(comparison_sql(event_filter="AEREL IN ('POSSIBLE', 'PROBABLE')"), FULL),
    "compare_fatal_events": _from(comparison_sql(event_filter="AEOUT = 'FATAL'"), FULL),
    "compare_per_study_by_term": _from(
        comparison_sql(strata="AEDECOD", group="STUDYID", per_study=True),
        f"SELECT grp AS STUDYID, {COMPARISON_COLUMNS}, tooltip FROM cmp",
    ),
    "compare_by_actual_arm": _from(comparison_sql(arm="ACTARM"), FULL),
    "compare_by_sex_subgroup": _from(comparison_sql(group="SEX"), f"SELECT grp AS SEX, {COMPARISON_COLUMNS}, tooltip FROM cmp"),
    "compare_by_age_group": _from(
        comparison_sql(group="CASE WHEN AGE < 65 THEN '<65' WHEN AGE >= 65 THEN '>=65' END"),
        f"SELECT grp AS AGEGR, {COMPARISON_COLUMNS}, tooltip FROM cmp",
    ),
    "compare_per_study": _from(
        comparison_sql(group="STUDYID", per_study=True), f"SELECT grp AS STUDYID, {COMPARISON_COLUMNS}, tooltip FROM cmp"
    ),
    "compare_curated_events": _from(comparison_sql(events="curated", prelude=CURATED), FULL),
    "upsert_adverse_events": f"WITH {CURATED} SELECT {EVENT_COLUMNS} FROM curated",
    "risk_ratio": _from(ALL_ARMS_RR, MEASURES),
    "risk_ratio_sparse": _from(ALL_ARMS_BY_VERBATIM_RR, MEASURES),
    "risk_difference": _from(ALL_ARMS_RD, MEASURES),
    "significance_score": _from(ALL_ARMS_RR, "SELECT comp_grp, strata, pvalue, logp FROM cmp"),
    "row_descriptions": _from(ALL_ARMS_RR, "SELECT comp_grp, strata, tooltip FROM cmp"),
    "corrected_row_descriptions": _from(
        comparison_sql(measure="RD", corrected=True), "SELECT comp_grp, strata, tooltip FROM cmp"
    ),
    "strata_by_frequency": _from(
        ALL_ARMS_RR,
        "SELECT comp_grp, strata, eventN_total, CAST(row_number() OVER (PARTITION BY comp_grp "
        "ORDER BY eventN_total DESC, strata) AS INTEGER) AS rank FROM cmp",
    ),
    "classify_signals": _from(
        ALL_ARMS_RR, f"SELECT comp_grp, strata, estimate, pvalue, {CLASS_SQL.format(p=0.05, e=1.0)} AS diffexp FROM cmp"
    ),
    "classify_custom_cutoffs": _from(
        ALL_ARMS_RR, f"SELECT comp_grp, strata, estimate, pvalue, {CLASS_SQL.format(p=0.01, e=1.5)} AS diffexp FROM cmp"
    ),
    "significant_signals": _from(
        ALL_ARMS_RR,
        f", c AS (SELECT *, {CLASS_SQL.format(p=0.05, e=1.0)} AS diffexp FROM cmp) "
        "SELECT comp_grp, strata, estimate, pvalue, logp, diffexp FROM c WHERE diffexp <> 'NO'",
    ),
    "signal_event_listing": _from(
        ALL_ARMS_RR,
        f", sig AS (SELECT DISTINCT strata FROM cmp WHERE {CLASS_SQL.format(p=0.05, e=1.0)} <> 'NO') "
        f"SELECT {EVENT_COLUMNS} FROM adverse_events WHERE AEBODSYS IN (SELECT strata FROM sig)",
    ),
    "highlight_strata": _from(
        ALL_ARMS_RR,
        "SELECT comp_grp, strata, estimate, logp, CASE WHEN strata IN ('Neural and sensory conditions', "
        "'Dermal conditions') THEN 1.0 ELSE 0.7 END AS alpha FROM cmp",
    ),
    "point_table": point_table_sql(ALL_ARMS_RR),
    "point_table_risk_difference": point_table_sql(ALL_ARMS_RD, ecut=0.0),
    "point_table_by_term": point_table_sql(ALL_ARMS_BY_TERM_RR),
    "point_table_with_selection": point_table_sql(ALL_ARMS_RR, highlight=f"strata IN ({REGION})"),
    "select_region": _from(ALL_ARMS_RR, REGION),
    "region_comparison_listing": _from(
        ALL_ARMS_RR, f"SELECT {COMPARISON_COLUMNS} FROM cmp WHERE strata IN ({REGION})"
    ),
    "region_event_listing": _from(
        ALL_ARMS_RR, f"SELECT {EVENT_COLUMNS} FROM adverse_events WHERE AEBODSYS IN ({REGION})"
    ),
    "comparison_selection_summary": _from(
        ALL_ARMS_RR,
        f", sel AS ({REGION}), listing AS (SELECT * FROM cmp WHERE strata IN (SELECT strata FROM sel)) {SUMMARY}",
    ),
    "event_selection_summary": _from(
        ALL_ARMS_RR,
        f", sel AS ({REGION}), listing AS (SELECT * FROM adverse_events WHERE AEBODSYS IN "
        f"(SELECT strata FROM sel)) {SUMMARY}",
    ),
    "comparison_drilldown": _from(
        ALL_ARMS_RR,
        f"SELECT {COMPARISON_COLUMNS} FROM cmp WHERE strata IN ('Dermal conditions', 'Eye conditions')",
    ),
    "event_drilldown": (
        f"SELECT {EVENT_COLUMNS} FROM adverse_events WHERE AEBODSYS IN ('Dermal conditions', 'Eye conditions')"
    ),
    "event_drilldown_by_term": f"SELECT {EVENT_COLUMNS} FROM adverse_events WHERE AEDECOD IN ('Head pressure', 'Itching')",
    "nearest_points": NEAREST_POINTS_SQL,
    "nearest_point_details": (
        f"WITH np AS ({NEAREST_POINTS_SQL}) SELECT count(*) AS n_points, "
        "string_agg(tooltip, '<hr>' ORDER BY rank) AS details FROM np"
    ),
    "unknown_subject_events": (
        f"SELECT {EVENT_COLUMNS} FROM adverse_events e WHERE NOT EXISTS "
        "(SELECT 1 FROM subjects s WHERE s.USUBJID IS NOT DISTINCT FROM e.USUBJID)"
    ),
    "uncoded_events": f"SELECT {EVENT_COLUMNS} FROM adverse_events WHERE AEDECOD IS NULL OR AEBODSYS IS NULL",
    "compare_by_data_cut": _from(BY_CUT, f"SELECT grp AS cut_date, {COMPARISON_COLUMNS} FROM cmp"),
    "first_signal_time": _from(
        BY_CUT,
        f", c AS (SELECT grp AS cut_date, comp_grp, strata, {CLASS_SQL.format(p=0.05, e=1.0)} AS diffexp FROM cmp) "
        "SELECT comp_grp, strata, diffexp, min(cut_date) AS first_cut, max(cut_date) AS last_cut, "
        "count(*) AS n_cuts FROM c WHERE diffexp <> 'NO' GROUP BY comp_grp, strata, diffexp",
    ),
}
