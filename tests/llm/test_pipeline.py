"""Tests that each pipeline stage feeds the next and clean documents pass through unchanged."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from postpulse.session import create_local_df
from postpulse.storage.location import Location
from tests.llm.corpus import (
    DOC_SCHEMA,
    apply_random_edits,
    insulting,
    make_edge_case_rows,
    prose,
)

# The last three column names deliberately collide with columns that the operators add.
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, n_chars bigint, score string, row int, kept int"
)
LABEL_SCHEMA = "doc_id bigint, toxic int"

_rng = random.Random(0)
CLEAN_DOCS = {n: prose(_rng, 100) for n in range(200)}
TOXIC_DOCS = {n: insulting(_rng, 100) for n in range(200, 260)}
TEMPLATE = "Thank you for your order. It was paid with the card number "
# The email address and card numbers are synthetic test data.
INJECTED_DOCS = {
    300: CLEAN_DOCS[0],
    301: apply_random_edits(_rng, CLEAN_DOCS[1], 1),
    302: f"<{CLEAN_DOCS[2][100:500]}>",
    303: CLEAN_DOCS[3][:80],
    304: "write to ann@example.org",
    305: f"{TEMPLATE}4111 1111 1111 1111 today",
    306: f"{TEMPLATE}4012 8888 8888 1881 on Monday",
}


def write_corpus(spark, folder, rows):
    documents = [
        (doc_id, text, text and len(text) or None, None, 1, 2) for doc_id, text in rows
    ]
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id, _ in rows]
    (folder / "documents.parquet").write_table(
        create_local_df(spark, documents, DOCUMENT_SCHEMA)
    )
    (folder / "labels.parquet").write_table(
        create_local_df(spark, labels, LABEL_SCHEMA)
    )
    return folder.path


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    folder = Location(spark, str(tmp_path_factory.mktemp("pipeline")))
    rows = [
        *(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(),
        *make_edge_case_rows(long_words=5000),
    ]
    corpus_pipeline.run(spark, write_corpus(spark, folder, rows), folder.path)
    return {
        name: (folder / name).read_table().collect()
        for name, _ in corpus_pipeline.STAGES
    }


def get_dropped_ids(before, after):
    return Counter(row.doc_id for row in before) - Counter(row.doc_id for row in after)


def test_only_toxic_documents_are_rejected(stages):
    expected_ids = [
        *CLEAN_DOCS,
        *INJECTED_DOCS,
        *(doc_id for doc_id, _ in make_edge_case_rows(0)),
    ]
    assert Counter(row.doc_id for row in stages["toxicity"]) == Counter(expected_ids)


def test_deduplication_keeps_first_document_per_cluster(stages):
    assert get_dropped_ids(stages["toxicity"], stages["near_duplicates"]) == Counter(
        [300, 301, 9002, 9006]
    )


def test_only_repeated_passages_and_pii_are_removed(stages):
    before = set(stages["near_duplicates"])
    after = set(stages["personal_data"])
    assert {row.doc_id for row in before - after} == {302, 303, 304, 305, 306}
    changed = {
        302: "<>",
        304: "write to [EMAIL]",
        305: f"{TEMPLATE}[CARD] today",
        306: "on Monday",
    }
    assert after - before == {
        (n, text, len(text), None, 1, 2) for n, text in changed.items()
    }


def test_all_remaining_tokens_are_packed(stages, library_tokenizer):
    expected, packed = Counter(), Counter()
    for row in stages["personal_data"]:
        expected[row.doc_id] += len(library_tokenizer.encode(row.text or "")) + 1
    for row in stages["packing"]:
        packed[row.doc_id] += row.length
    assert packed == expected


def test_removing_adjacent_passage_leaves_no_partial_pii(spark, table):
    # All numbers and addresses are synthetic test data.
    pii_pairs = [
        ("4111 1111 1111 1111", "4012 8888 8888 1881"),
        ("+1 415 555 0127", "+1 212 555 0177"),
        ("jo.kim@example.org", "jo.quux@example.org"),
        ("10.0.0.11", "10.0.7.21"),
        ("(415) 555-0137", "(415) 555-0197"),
        ("zq [at] example [dot] org", "zqx [at] example [dot] org"),
        ("2001:db8::ff:1", "2001:db8::aa:1"),
    ]
    rng, rows = random.Random(1), []
    for pair in pii_pairs:
        prefix, suffix = prose(rng, 20), prose(rng, 20)
        rows += [
            f"{prefix} {value} {marker}"
            for value, marker in zip(pair, ("first", "SECOND"))
        ]
        rows += [
            f"{marker} {value} {suffix}"
            for value, marker in zip(pair, ("first", "SECOND"))
        ]
    deduplicated = corpus_pipeline.remove_repeated_passages(
        spark, table(DOC_SCHEMA, enumerate(rows)), ""
    )
    texts = [text.strip() for _, text in sorted(deduplicated.collect())]
    assert texts[::2] == rows[::2] and set(texts[1::2]) == {"SECOND"}


def test_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, write_corpus(spark, folder, [])).collect() == []
