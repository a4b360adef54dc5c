import io
import json
from http.client import IncompleteRead
from urllib.error import HTTPError

import pytest
from pyspark.sql.functions import spark_partition_id

from driftset.sources.responses import (
    DETAIL_FIELDS,
    Responses,
    download_responses,
    scan_responses,
)
from driftset.sources.vault import FolderVault, WebVault, resolve_vault
from driftset.sources.versions import VersionedTable
from tests.support import explain_plan, collect_sorted, table, make_vault

LAYOUT = ["status", "txo_id", "fre.area"]


def make_response_page(object_ids, details, project=1, sample=2):
    keys = ("project_id", "sample_id", "object_ids", "details")
    return json.dumps(dict(zip(keys, (project, sample, object_ids, details))))


@pytest.fixture
def responses(spark, folder):
    # Synthetic responses; the last five are intentionally malformed.
    lines = [
        make_response_page(
            [2**63 - 1, 2], [["V", 2**53 + 1, " é\n"], ["P", None, None]]
        ),
        make_response_page([3], [["V", None, "7"]], project=5, sample=None),
        make_response_page([], []),
        make_response_page([4, 5], [["V", 1, "x"]]),
        make_response_page([6], [["V", "six", "x"]]),
        make_response_page([7], [["V", 1]]),
        make_response_page(None, []),
        make_response_page([8], [["V", 1, "x"]])[:-3],
    ]
    folder.write("project/pages.jsonl", "\n".join(lines).encode())
    return Responses(spark, folder, LAYOUT)


def test_objects_zips_ids_with_details(responses):
    assert collect_sorted(responses.objects()) == [
        (3, 5, None, "V", None, "7"),
        (2**63 - 1, 1, 2, "V", 2**53 + 1, " é\n"),
    ]


def test_objects_filters_rows_and_selects_fields(responses):
    assert collect_sorted(responses.objects(project=5, fields=[])) == [(3, 5, None)]
    predicted_df = responses.objects(samples=[2], status="P", fields=["status"])
    assert collect_sorted(predicted_df) == [(2, 1, 2, "P")]
    assert responses.objects(status=None).count() == 3
    with pytest.raises(ValueError, match="depth"):
        responses.objects(fields=["depth"])


def test_malformed_documents_are_quarantined(responses):
    quarantine_df = responses.quarantine().filter(
        "document is not null and file like '%pages.jsonl'"
    )
    assert [problem for (problem,) in collect_sorted(quarantine_df, "problem")] == [
        *("bad_entry", "bad_entry", "incomplete", "unequal_lists", "unparsable")
    ]


def test_free_fields_use_per_document_field_names(spark, folder):
    def make_page_with_fields(objid, fields, values):
        document = json.loads(make_response_page([objid], [[*"V1ab", 0, 0, *values]]))
        return json.dumps(document | {"fields": fields})

    # Synthetic responses; the last three are intentionally malformed.
    lines = [
        make_page_with_fields(1, ["x", "y"], ["1", None]),
        make_page_with_fields(2, ["y", "x"], [' "2"\n', "3"]),
    ]
    lines += [
        make_page_with_fields(3, ["x"], []),
        make_page_with_fields(4, ["x", "x"], "12"),
    ]
    lines += [make_page_with_fields(5, [None], "1")]
    folder.write("pages.jsonl", "\n".join(lines).encode())
    responses = Responses(spark, folder)
    assert dict(collect_sorted(responses.catalogue_objects(), "objid", "free")) == {
        1: {"x": "1", "y": None},
        2: {"x": "3", "y": ' "2"\n'},
    }
    problems = [
        problem for (problem,) in collect_sorted(responses.quarantine(), "problem")
    ]
    assert problems == ["bad_entry", "bad_fields", "bad_fields"]


def test_scan_filters_by_sample_and_writes_quarantine_table(
    spark, responses, own_folder
):
    samples_df = table(spark, "project_samples", [(2, 1)])
    quarantine_path = own_folder / "bad.parquet"
    assert collect_sorted(
        scan_responses(responses, samples_df, quarantine_path, status="P"), "objid"
    ) == [(2,)]
    assert VersionedTable(spark, quarantine_path).read().count() == 5


def test_download_paginates_all_samples_into_catalogue_table(spark, folder):
    sample_sizes = {1: 0, 2: 1, 3: 20, 4: 45}

    def fake_request(project, sample, start, size):
        objids = [100 * sample + i for i in range(sample_sizes[sample])][
            start : start + size
        ]
        details = [
            ["V", project, None, f"{objid}.png", 1.5, None, "7"] for objid in objids
        ]
        return {"total": sample_sizes[sample], "object_ids": objids, "details": details}

    samples_df = table(
        spark, "project_samples", [(sample, 9) for sample in sample_sizes]
    )
    pages = download_responses(
        samples_df, fake_request, folder, page_size=10, connections=3
    )
    objects_df = Responses(spark, pages, [*DETAIL_FIELDS, "perim."]).catalogue_objects()
    assert objects_df.dtypes == table(spark, "catalogue_objects").dtypes
    assert collect_sorted(objects_df) == [
        (objid, 9, sample, "V", 9, None, f"{objid}.png", 1.5, None, {"perim.": "7"})
        for sample, size in sample_sizes.items()
        for objid in range(100 * sample, 100 * sample + size)
    ]


@pytest.mark.parametrize("kind", ["table", "folder", "web"])
def test_vaults_return_same_content_and_block_path_traversal(
    spark, folder, tmp_path, kind
):
    stored_files = {"a/é #1?.png": b"one", "a/empty": b""}
    for path, content in stored_files.items():
        folder.write(f"vault/{path}", content)
    folder.write("outside", b"private")
    vault = {
        "table": make_vault(spark, tmp_path, stored_files),
        "folder": FolderVault(folder / "vault"),
        "web": WebVault((folder / "vault").uri),
    }[kind]
    file_names = [
        *stored_files,
        "a/é #1?.png",
        "a/absent",
        "a",
        "a/empty/below",
        "../outside",
        None,
    ]
    objects_df = table(
        spark, "objid bigint, img_file_name string", enumerate(file_names)
    )
    assert collect_sorted(vault.attach(objects_df), "objid", "content", "failure") == [
        (objid, stored_files.get(name), None) for objid, name in enumerate(file_names)
    ]


def test_attach_balances_skewed_file_names_across_partitions(spark, tmp_path, capsys):
    vault = make_vault(spark, tmp_path, {str(i): bytes([i]) for i in range(200)})
    file_name_expr = "string(if(id % 3 = 0, 7, id % 200)) as img_file_name"
    attached_df = vault.attach(
        spark.range(9_000).selectExpr("id as objid", file_name_expr)
    )
    assert (
        "content"
        not in explain_plan(attached_df, capsys)
        .split("MapInArrow")[1]
        .split("\n", 1)[1]
    )
    matched_df = attached_df.filter(
        "ascii(decode(content, 'ISO-8859-1')) = int(img_file_name)"
    )
    partition_sizes = [
        n for _, n in matched_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9_000 and max(partition_sizes) < 9_000 / 6


def make_http_error(code):
    return HTTPError("https://vault.invalid", code, "made up for the test", {}, None)


@pytest.mark.parametrize(
    ("answers", "content", "failure"),
    [
        ([make_http_error(503), TimeoutError(), b"file"], b"file", None),
        ([IncompleteRead(b"fi"), b"file"], b"file", None),
        ([make_http_error(404)], None, None),
        ([make_http_error(403)], None, "403"),
        ([make_http_error(500)] * 3, None, "500"),
    ],
)
def test_web_vault_retries_only_transient_errors(answers, content, failure):
    answers = list(answers)

    def fake_opener(url, timeout):
        assert (url, timeout) == ("https://vault.invalid/a%20b.png", 60)
        if isinstance(response := answers.pop(0), Exception):
            raise response
        return io.BytesIO(response)

    actual, error = WebVault(
        "https://vault.invalid/", attempts=3, pause=0, opener=fake_opener
    ).get("a b.png")
    assert actual == content and not answers
    assert error is None if failure is None else failure in error


def test_resolve_vault_falls_back_to_web_only_without_mount(folder):
    assert isinstance(resolve_vault(folder, "https://vault.invalid"), WebVault)
    folder.write("a.png", b"")
    assert isinstance(resolve_vault(folder, "https://vault.invalid"), FolderVault)
