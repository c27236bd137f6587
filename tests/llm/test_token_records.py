import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from serieslake.llm.checksums import crc32c
from serieslake.llm.queries import RECORD_TOKENIZER, token_record_audit
from serieslake.llm.token_records import frame, read_token_records, write_token_records
from serieslake.llm.tokens import Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    reference_token_ids,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

ROWS = [(n, generate_text(n, n % 7)) for n in range(60)]


def bitwise_crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def read_payloads(data):
    """Yield TFRecord payloads sequentially without using the index, verifying their checksums."""

    def masked_crc32c(message):
        checksum = bitwise_crc32c(message)
        return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32

    while data:
        size, size_checksum = struct.unpack_from("<QI", data)
        payload, checksum = struct.unpack_from(f"<{size}sI", data, 12)
        assert (size_checksum, checksum) == (
            masked_crc32c(data[:8]),
            masked_crc32c(payload),
        )
        yield payload
        data = data[size + 16 :]


@pytest.fixture
def dataset(make_documents, as_on_large_data, tmp_path):
    path = tmp_path / "token records"
    write_token_records(
        make_documents(ROWS), str(path), Tokenizer.load(RECORD_TOKENIZER), end_id=1
    )
    return path


def test_crc32c_matches_standard_check_value_and_bitwise_reference():
    messages = [
        b"123456789",
        *(random.Random(size).randbytes(size) for size in [*range(40), 1_000, 4_097]),
    ]
    assert crc32c(messages).tolist() == [0xE3069283, *map(bitwise_crc32c, messages[1:])]


def test_shards_contain_all_records_in_order(dataset):
    shards = sorted((dataset / "shards").iterdir())
    stored_ids = [
        np.frombuffer(payload, "<u2").tolist()
        for shard in shards
        for payload in read_payloads(shard.read_bytes())
    ]
    assert len(shards) > 1
    assert stored_ids == [
        [*ids, 1]
        for ids in reference_token_ids(RECORD_TOKENIZER, [text for _, text in ROWS])
    ]


def test_failed_task_leaves_no_partial_shard(
    make_documents, configure, monkeypatch, tmp_path
):
    framed_batch_sizes = []

    def fail_on_second_batch(payloads):
        if framed_batch_sizes and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        framed_batch_sizes.append(len(payloads))
        return frame(payloads)

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    monkeypatch.setattr("serieslake.llm.token_records.frame", fail_on_second_batch)
    write_token_records(
        make_documents(ROWS), str(tmp_path), Tokenizer.load(RECORD_TOKENIZER), end_id=1
    )
    assert list(tmp_path.glob("shards/_draft-*"))
    assert sum(
        1
        for shard in tmp_path.glob("shards/*.tfrecord")
        for _ in read_payloads(shard.read_bytes())
    ) == len(ROWS)


def test_shuffled_read_is_deterministic_per_seed(spark, dataset):
    ordered, shuffled, same_seed_rows, other_seed_rows = (
        read_token_records(spark, str(dataset), seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert [row.doc_id for row in ordered] == list(range(60))
    assert sorted(shuffled) == sorted(other_seed_rows) == ordered
    assert ordered != shuffled == same_seed_rows != other_seed_rows


@pytest.mark.parametrize(
    "place", [0, 9, 12, -1], ids=["size", "checksum of size", "ids", "checksum of ids"]
)
def test_read_fails_on_corrupt_record(spark, dataset, place):
    shard = min((dataset / "shards").iterdir())
    # Flip one bit to simulate corruption.
    data = bytearray(shard.read_bytes())
    data[place] ^= 1
    shard.write_bytes(data)
    with pytest.raises(PythonException, match="damaged record"):
        read_token_records(spark, str(dataset)).collect()


def test_does_not_overwrite_existing_dataset(make_documents, dataset):
    with pytest.raises(FileExistsError):
        write_token_records(
            make_documents(ROWS),
            str(dataset),
            Tokenizer.load(RECORD_TOKENIZER),
            end_id=1,
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd rows", "no rows"])
def test_round_trip(spark, make_documents, tmp_path, rows):
    documents = with_conflicting_columns(make_documents(rows))
    write_token_records(
        documents, str(tmp_path), Tokenizer.load(RECORD_TOKENIZER), end_id=1
    )
    records = read_token_records(spark, str(tmp_path)).collect()

    expected = zip(
        rows,
        reference_token_ids(RECORD_TOKENIZER, [text for _, text in rows]),
        strict=True,
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in records]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, [*ids, 1]) for (doc_id, _), ids in expected), key=str
    )
    assert [row.doc_id for row in records] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda n: (n is None, n)
    )
    assert [row.start for row in records] == list(
        accumulate((row.n_tokens for row in records), initial=0)
    )[:-1]


def test_audit_query_matches_reference_tokenizer(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(read_rows(small_dir, "documents", "doc_id", "text")), strict=True
    )
    sequences = [
        np.array([*ids, 1], "<u4")
        for ids in reference_token_ids(RECORD_TOKENIZER, texts)
    ]
    starts = accumulate(map(len, sequences), initial=0)
    expected = zip(
        doc_ids, starts, map(len, sequences), map(zlib.crc32, sequences), strict=False
    )
    assert row_multiset(token_record_audit(spark, small_dir)) == dict.fromkeys(
        expected, 1
    )
