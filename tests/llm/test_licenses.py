"""Test that license names match at any position and that notices require their key phrases."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from dealwright.llm import jobs
from dealwright.llm.license_templates import TEMPLATES
from dealwright.llm.licenses import scan_licenses
from tests.llm.corpus import documents, make_edge_case_documents, words
from tests.support.compare import rows

LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def expected_license_report(doc_id, text):
    tokens = words(text)
    matches = [
        (start, label)
        for name, label in LICENSE_LABELS.items()
        for start in range(len(tokens))
        if tokens[start : start + name.count(" ") + 1] == name.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(tokens), len(matches), *start_bounds, ",".join(labels)


def test_job_counts_all_license_name_occurrences(spark, sample_dir, tmp_path):
    fragments = ["MIT", "mit", "License", "licenses", "Apache", "general", "PUBLIC"]
    fragments += ["é", "the", "MİT"]
    rng = random.Random(5)
    docs = [
        (
            n,
            "".join(
                rng.choice(fragments) + rng.choice("  \n-_é")
                for _ in range(rng.randrange(90))
            ),
        )
        for n in range(400)
    ]
    docs += docs[:30] + [(1, "mit license " * 5000)] + make_edge_case_documents()
    docs += rows(jobs.read_corpus_table(spark, sample_dir), "doc_id", "text")
    input_table = pa.table(list(map(list, zip(*docs, strict=True))), ["doc_id", "text"])
    pq.write_table(input_table, tmp_path / "documents.parquet")
    actual = rows(jobs.license_findings(spark, str(tmp_path)))
    assert Counter(row[:6] for row in actual) == Counter(
        expected_license_report(*doc) for doc in docs
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 <= score <= 1 and bool(score) == bool(labels)


def test_each_template_matches_its_own_text(spark):
    docs = [
        (n, f"One two. {template.text} Three.") for n, template in enumerate(TEMPLATES)
    ]
    for template_id, _, matches in rows(scan_licenses(documents(spark, docs))):
        self_matches = [
            (m["start"], m["score"], m["verbatim"])
            for m in matches
            if m["template"] == template_id
        ]
        assert self_matches == [(2, 1.0, True)]


def test_fuzzy_notice_match_requires_key_phrases(spark):
    notice = (
        "Redistribution and use in source and binary forms, with or without {}, are {}"
    )
    notice += " provided"
    cases = {
        notice.format("changes", "permitted"): ["bsd"],
        notice.format("modification", "forbidden"): [],
        "Apache License, Version 2.0": ["apache", "apache-2.0"],
        "Licensed under the Apache License, Version 1.1": ["apache"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
        "Er kam mit der License": [],
    }
    actual = sorted(rows(scan_licenses(documents(spark, list(enumerate(cases))))))
    assert [sorted(m["label"] for m in matches) for *_, matches in actual] == list(
        cases.values()
    )
    assert 0.5 <= actual[0][2][0]["score"] < 1


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
