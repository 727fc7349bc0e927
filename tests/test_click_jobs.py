"""Click jobs agree with their reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from streamtally.plans import clicks as P
from streamtally.plans import clicks_sql as S
from tests.oracle import assert_same, rows_of_spark, rows_of_sql

CASES = [
    (P.split_fields, S.SPLIT_FIELDS),
    (P.request_path_of_lines, S.REQUEST_PATH),
    (P.course_id_of_lines, S.COURSE_ID_PARSE),
    (P.status_code_of_lines, S.STATUS_CODE_PARSE),
    (P.epoch_millis_of_lines, S.EPOCH_MILLIS),
    (P.compact_time_of_lines, S.COMPACT_TIME),
    (P.day_of_lines, S.DAY_KEY),
    (P.referer_host_of_lines, S.REFERER_HOST),
    (P.clean_click_log, S.CLEAN_CLICK_LOG),
    (P.malformed_log_quarantine, S.MALFORMED_LOG_QUARANTINE),
    (P.filter_course_clicks, S.FILTER_COURSE_CLICKS),
    (P.filter_search_referrals, S.FILTER_SEARCH_REFERRALS),
    (P.daily_course_clicks, S.DAILY_COURSE_CLICKS),
    (P.daily_search_clicks, S.DAILY_SEARCH_CLICKS),
    (P.search_host_daily_clicks, S.SEARCH_HOST_DAILY_CLICKS),
    (P.counter_row_keys, S.COUNTER_ROW_KEYS),
    (P.click_outcome_counts, S.CLICK_OUTCOME_COUNTS),
    (P.late_click_counts, S.LATE_CLICK_COUNTS),
    (P.course_clicks_per_minute, S.COURSE_CLICKS_PER_MINUTE),
    (P.quarantine_reason_daily, S.QUARANTINE_REASON_DAILY),
    (P.top_courses_per_day, S.TOP_COURSES_PER_DAY),
    (P.referral_share_by_host, S.REFERRAL_SHARE_BY_HOST),
    (P.course_status_daily, S.COURSE_STATUS_DAILY),
    (P.search_phrase_clicks, S.SEARCH_PHRASE_CLICKS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_visitor_estimates_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(d, c): v for (d, c, v) in rows_of_spark(P.approx_daily_course_visitors(spark, folder))}
    exact = {(d, c): v for (d, c, v) in rows_of_sql(folder, S.APPROX_DAILY_COURSE_VISITORS)}
    assert got.keys() == exact.keys()
    within5 = 0
    for k, true in exact.items():
        est = got[k]
        if true <= 100:
            assert est == true, (k, est, true)
        assert abs(est - true) <= 0.10 * true
        within5 += abs(est - true) <= 0.05 * true
    assert within5 >= 0.95 * len(exact)
