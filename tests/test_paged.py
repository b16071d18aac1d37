"""Tests that pagination reaches the last record of fake services that cap their page size, fail, and grow."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablework.loaders import LoadError, load_records
from tablework.sources import paged
from tablework.storage.store import Store
from tablework.streaming import open_data
from tablework.streaming.sink import run_available_now
from tests.support.services import (
    PAGED_URL,
    PagedService,
    make_client,
    read_task_requests,
)
from tests.support.tables import assert_rows


def make_resource(service, url=PAGED_URL, **options):
    return paged.PagedResource(url, client=make_client(service), **options)


def expected_rows(positions):
    return [(n, str(n)) for n in positions]


@settings(deadline=None, database=None)
@given(
    st.data(),
    st.integers(0, 400),
    st.integers(1, 40),
    st.integers(1, 60),
    st.none() | st.integers(0, 500),
)
def test_every_position_is_read_or_reported_missing_exactly_once(
    data, size, max_page_size, page_size, limit
):
    outages = data.draw(
        st.lists(st.tuples(st.integers(0, size), st.integers(1, 120)), max_size=3)
    )
    unreachable = {
        n for start, length in outages for n in range(start, min(start + length, size))
    }
    resource = make_resource(
        PagedService(size, max_page_size, unreachable), page_size=page_size
    )
    end = resource.find_end(limit)
    assert end == (size if limit is None else min(size, limit))
    assert resource.find_end(limit, start=data.draw(st.integers(0, size))) == end
    coverage = [
        (page.page_offset + n, not page.error)
        for page in resource.read(0, end)
        for n in range(page.n_records)
    ]
    assert coverage == [(n, n not in unreachable) for n in range(end)]


def test_find_end_uses_few_requests_for_large_resource(tmp_path):
    service = PagedService(
        10**11 + 7, unreachable=range(10**9, 10**11), log=tmp_path / "log"
    )
    assert make_resource(service).find_end() == service.size
    assert len(service.log.read_text().splitlines()) < 200


@pytest.mark.parametrize(
    "service", [PagedService(10**30), PagedService(50, unreachable=range(50, 10**30))]
)
def test_find_end_raises_when_service_never_returns_empty_page(service):
    with pytest.raises(LoadError, match="end of the resource is unknown"):
        make_resource(service).find_end()


def test_find_end_ignores_failures_past_last_record():
    assert make_resource(PagedService(70, unreachable=range(150, 200))).find_end() == 70


def test_outage_exceeding_limit_raises():
    resource = make_resource(
        PagedService(1000, unreachable=range(500, 1000)), longest_outage=99
    )
    with pytest.raises(LoadError, match="no answer from 872 to 999"):
        resource.find_end()
    with pytest.raises(
        LoadError, match="failed at 100 positions up to 599: status 503"
    ):
        list(resource.read(0, 1000))


@pytest.mark.parametrize(
    "answer", ["[]", '[{"n": 1}', '{"error": true}', "[1]", "[null]", '[{"n": NaN}]']
)
def test_transient_empty_or_malformed_response_does_not_end_pagination(answer):
    assert (
        make_resource(PagedService(100, first_answers={15: answer})).find_end() == 100
    )
    pages = list(
        make_resource(PagedService(30, first_answers={10: answer}), page_size=10).read(
            0, 30
        )
    )
    assert [(page.page_offset, page.n_records, page.error) for page in pages] == [
        (n, 10, None) for n in (0, 10, 20)
    ]


def test_poison_record_is_isolated_from_rest_of_page():
    pages = list(
        make_resource(PagedService(300, poisoned=(137,)), page_size=100).read(0, 300)
    )
    assert [page.page_offset for page in pages if page.error] == [137]
    assert sum(page.n_records for page in pages) == 300 and len(pages) < 30


def test_service_with_page_size_cap_is_fully_read_by_parallel_tasks(spark, tmp_path):
    service = PagedService(5000, most=500, log=tmp_path / "log")
    assert_rows(
        load_records(spark, PAGED_URL, None, client=make_client(service, parallel=3)),
        expected_rows(range(5000)),
    )
    tasks, offsets = zip(*read_task_requests(service.log))
    assert len(set(tasks)) == 3 and sorted(offsets) == list(range(0, 5000, 500))


def test_outage_is_recorded_and_rerun_fetches_only_missing_and_new_records(
    spark, tmp_path
):
    def load(service):
        store = Store(spark, str(tmp_path / "out"))
        return load_records(
            spark, PAGED_URL, None, 10, make_client(service), store
        ), store.read("missing_positions")

    outage = range(320, 1600)
    records_df, missing_df = load(PagedService(5000, unreachable=outage))
    assert_rows(records_df, expected_rows(n for n in range(5000) if n not in outage))
    assert_rows(missing_df, [(n, 503, "status 503") for n in outage])

    records_df, missing_df = load(
        updated_service := PagedService(5025, log=tmp_path / "log")
    )
    assert_rows(records_df, expected_rows(range(5025)))
    assert missing_df.isEmpty()
    assert sorted(offset for _, offset in read_task_requests(updated_service.log)) == [
        *outage[::10],
        5000,
        5010,
        5020,
    ]


def test_data_source_finds_end_and_truncates_oversized_responses(spark):
    paged.register(spark, make_client(PagedService(230, most=40)))
    options = {
        "url": "https://data.example/records?offset={offset}",
        "page_size": 25,
        "min_tasks": 4,
    }
    pages_df = spark.read.format("paged_json").options(**options).load()
    assert pages_df.rdd.getNumPartitions() == 4
    assert_rows(
        paged.explode_numbered_records(pages_df).selectExpr("record_no", "record.n"),
        expected_rows(range(230)),
    )


def test_empty_resource_returns_no_rows(spark):
    records_df = load_records(
        spark, PAGED_URL, client=make_client(PagedService(0)), keys=["n"]
    )
    assert records_df.columns == ["record_no", "n"] and records_df.isEmpty()


def test_find_end_uses_two_requests_when_no_new_records(tmp_path):
    service = PagedService(10**9, log=tmp_path / "log")
    assert make_resource(service).find_end(start=service.size) == service.size
    assert len(service.log.read_text().splitlines()) == 2


def test_interrupted_mirror_resumes_from_last_commit(spark, tmp_path):
    def mirror(service):
        resource = make_resource(service, page_size=10, longest_outage=5)
        paged.mirror_resource(
            resource, Store(spark, str(tmp_path / "out")), pages_per_commit=20
        )

    with pytest.raises(Exception, match="The service has failed"):
        mirror(PagedService(500, unreachable={7, *range(300, 400)}))
    mirror(recovered_service := PagedService(500, log=tmp_path / "log"))
    store = Store(spark, str(tmp_path / "out"))
    assert_rows(
        store.read("records").selectExpr("record_no", "record.n"),
        expected_rows(range(500)),
    )
    assert store.read("missing_positions").isEmpty()
    assert sorted(
        offset for _, offset in read_task_requests(recovered_service.log)
    ) == [7, *range(200, 500, 10)]


def test_missing_positions_are_kept_past_limit_but_dropped_past_resource_end(spark):
    paged.mirror_resource(
        make_resource(PagedService(20, unreachable={3, 15, 20})), store := Store(spark)
    )
    paged.mirror_resource(make_resource(PagedService(20)), store, limit=10)
    assert_rows(store.read("missing_positions").select("record_no"), [(15,), (20,)])
    paged.mirror_resource(make_resource(PagedService(20)), store)
    assert (
        store.read("missing_positions").isEmpty()
        and store.read("records").count() == 20
    )


def test_stream_resumes_batch_mirror_and_tolerates_failure_and_lagging_service(
    spark, tmp_path
):
    def run_stream(
        service,
        on_batch=lambda records_df, changes: changes.append(
            "seen", records_df.select("record_no")
        ),
    ):
        resource = make_resource(service, page_size=10)
        store = Store(spark, str(tmp_path))
        run_available_now(
            spark, open_data.build_resource_mirror_writer(resource, store, on_batch)
        )
        return store

    def fail_batch(_records_df, _changes):
        raise RuntimeError("stopped for the test")

    paged.mirror_resource(
        make_resource(PagedService(30, unreachable={5})), Store(spark, str(tmp_path))
    )
    with pytest.raises(Exception, match="stopped for the test"):
        run_stream(PagedService(80), fail_batch)
    assert (
        run_stream(PagedService(80, most=7, unreachable=range(50, 55)))
        .read("missing_positions")
        .count()
        == 5
    )
    run_stream(PagedService(40))
    store = run_stream(PagedService(125))
    assert_rows(
        store.read("records").selectExpr("record_no", "record.n"),
        expected_rows(range(125)),
    )
    assert_rows(store.read("seen"), [(n,) for n in (5, *range(30, 125))])
    assert store.read("missing_positions").isEmpty()
    with pytest.raises(ValueError, match="not entered as responses"):
        open_data.build_reported_responses_writer(
            make_resource(PagedService(125)), store
        )
