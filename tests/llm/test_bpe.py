import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers.pre_tokenizers import ByteLevel

from review_ledger.llm import jobs
from review_ledger.llm.bpe import codec
from review_ledger.llm.bpe.splitting import PreTokenizer
from review_ledger.llm.bpe.transducer import Lexicon, compile_lexicon
from review_ledger.llm.bpe.vocabulary import Vocabulary
from review_ledger.llm.common.tokenizer_files import read_tokenizer_definition
from tests.llm.corpus import (
    awkward,
    edge_case_text,
    documents,
    load_reference_tokenizer,
    load_sample_texts,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.parse(read_tokenizer_definition(jobs.BYTE_BPE))


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer(jobs.BYTE_BPE)


def open_lexicon(folder, lexicon_bytes):
    (folder / "lexicon").write_bytes(lexicon_bytes)
    return Lexicon.open(str(folder / "lexicon"))


@settings(deadline=None, derandomize=True, max_examples=400)
@given(strategies.lists(edge_case_text | strategies.text(), min_size=1))
def test_pre_tokenizer_matches_reference(texts):
    words, offsets = PreTokenizer([]).split(pa.array(texts))
    reference_split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert words[start:end].to_pylist() == [
            text[a:b].encode() for _, (a, b) in reference_split(text)
        ]


def test_transducer_shares_prefixes_and_suffixes(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"": [], b"ed": [3], b"ing": [4]}
    entries = {
        stem + suffix: [stem_id, *suffix_ids]
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    # States: start, four within a stem, one each after "e", "i", "in" and a full suffix, and end.
    assert open_lexicon(tmp_path, compile_lexicon(entries)).states == 10


def test_transducer_accepts_exactly_the_compiled_words(tmp_path):
    rng = random.Random(1)
    words = sorted(
        {bytes(rng.choices(b"ab\0", k=rng.randint(1, 7))) for _ in range(900)}
    )
    entries = {word: rng.choices(range(3), k=rng.randint(0, 4)) for word in words[::2]}
    lexicon = open_lexicon(tmp_path, compile_lexicon(entries))
    found, ids = lexicon.look_up(pa.array(words))
    assert found.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == list(entries.values())
    assert not lexicon.targets.flags.writeable and not lexicon.targets.flags.owndata


def test_lexicon_contains_most_frequent_words(spark, vocabulary, tmp_path):
    docs_df = documents(spark, [" often often often twice", " twice once"])
    lexicon = open_lexicon(
        tmp_path, codec.build_lexicon(docs_df, vocabulary, max_words=1)
    )
    found, _ = lexicon.look_up(pa.array([" often", " twice", " once", "<|endoftext|>"]))
    assert found.tolist() == [True, False, False, True]


@pytest.mark.parametrize("max_words", [0, 1000])
def test_edge_case_texts_match_reference_and_round_trip(
    spark, vocabulary, library, max_words
):
    texts = [None, "", *(awkward(200, seed) for seed in range(200))]
    texts += [
        fragment * n
        for fragment in ("a", "ab", " ", "0", "=", "ゾ")
        for n in (3, 48, 49, 5000)
    ]
    docs_df = documents(spark, texts)
    lexicon = codec.build_lexicon(docs_df, vocabulary, max_words=max_words)
    result_df = codec.decode(codec.encode(docs_df, vocabulary, lexicon), vocabulary)
    assert collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded_text") == [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in enumerate(texts)
    ]


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(4)
    sequences = [
        rng.choices([*range(94, 256), 50256, 60_000], k=12) for _ in range(300)
    ]
    ids = pa.array([*sequences, None, [None, -1, 64]], pa.list_(pa.int32()))
    df = spark.createDataFrame(pa.table({"n": range(len(ids)), "token_ids": ids}))
    decoded = [
        text
        for _, text in collect_sorted_rows(
            codec.decode(df, vocabulary), "n", "decoded_text"
        )
    ]
    assert decoded == [
        *library.decode_batch(sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_sample_digests_match_reference(spark, sample_dir, library):
    def compute_digests(text):
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        return len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    expected = sorted(
        (doc_id, *compute_digests(text))
        for doc_id, text in load_sample_texts(sample_dir).items()
    )
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, sample_dir)) == expected


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="only a byte-level BPE"):
        Vocabulary.parse(read_tokenizer_definition(jobs.WORD_BPE))
