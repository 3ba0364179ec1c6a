import time

import pyarrow as pa
import pyarrow.compute as pc

from jobtide.llm.batches import WorkerCache, split_text_batches, rebatch_by_key
from jobtide.llm.words import WordCache


def test_limits_batch_size_without_splitting_a_text():
    batch = pa.record_batch({"text": ["ab", "", "cd", "a long text", "e"]})
    assert [out["text"].to_pylist() for out in split_text_batches([batch], 4)] == [
        ["ab", "", "cd"],
        ["a long text"],
        ["e"],
    ]


def test_rebatching_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3])
    ]
    assert [out["key"].to_pylist() for out in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
    ]


def test_worker_cache_is_reused_across_tasks_and_evicted_when_idle(monkeypatch):
    monkeypatch.setattr("jobtide.llm.batches.IDLE_SECONDS", 60)
    factory_calls = []
    cache = WorkerCache(factory_calls.append)
    with cache.made_from("a"):
        pass
    with cache.made_from("a"):
        monkeypatch.setattr("jobtide.llm.batches.IDLE_SECONDS", 0)
    assert factory_calls == ["a"]
    time.sleep(1)
    with cache.made_from("a"):
        assert factory_calls == ["a", "a"]


def test_word_cache_returns_correct_results_when_full(monkeypatch):
    monkeypatch.setattr("jobtide.llm.words.SLOT_BITS", 2)
    monkeypatch.setattr("jobtide.llm.words.ANSWER_BYTES", 8)
    cache = WordCache(lambda words: pc.ascii_upper(words).cast(pa.binary()))
    for words in (
        [b"a", b"a\0", b"a"],
        [b"a\0", *(b"x" * size + b"y" for size in range(40))],
        [b"x" * 30, b"a"],
    ):
        data, _ = cache.expand(pa.array(words))
        assert data.tobytes() == b"".join(words).upper()
