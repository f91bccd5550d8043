"""Token files, packing, mixing, rules, licences, models and top-k search on small tables."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from motorlot.llm import licence_scan, mixing, packing, quality_rules, token_files, topk
from motorlot.llm.licence_texts import LICENCES, long_licences
from motorlot.llm.quality_ranking import rank_quality
from motorlot.llm.tokens import Encoder
from motorlot.llm.toxicity import score_toxicity
from tests.llm.rows import documents, odd_texts, prose


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _ids(tokenizer, texts, end, special_as_text=False):
    whole = Tokenizer.from_file(tokenizer)
    whole.encode_special_tokens = special_as_text
    return [[*whole.encode(t or "", add_special_tokens=False).ids, end] for t in texts]


@pytest.mark.parametrize("special_as_text", [False, True])
def test_encoding_pieces_equals_encoding_whole_texts(tokenizer, special_as_text):
    texts = [*odd_texts(), "tab\t  two\xa0 \n\n x", "  　 wide", "é à ", "it's  'll <|endoftext|>", "a  <|endoftext|>  b<|endoftext|>\n c", "a\x1c b\x85 c", " lead", "trail  "]
    ids, bounds = Encoder(tokenizer, special_as_text)(pa.array(texts, pa.string()), 7)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == _ids(tokenizer, texts, 7, special_as_text)
    assert (50256 in ids) != special_as_text


@pytest.mark.parametrize("width", [1, 7, 8, 16, 17, 32])
def test_packed_ids_round_trip_and_random_access(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1001).astype(np.uint32)
    packed = token_files.pack_ids(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    for a, b in ((0, 1001), (3, 4), (500, 999), (7, 7)):
        assert (token_files.unpack_ids(packed, width, a, b) == ids[a:b]).all()


def test_token_files_hold_the_corpus_in_order(spark, tokenizer, tmp_path):
    texts = odd_texts()
    token_files.write_tokens(documents(spark, texts), tokenizer, str(tmp_path / "t"), 2)
    rows = sorted(token_files.read_tokens(spark, str(tmp_path / "t")).collect())
    assert [np.frombuffer(r.tokens, "<u4").tolist() for r in rows] == _ids(tokenizer, texts, 2)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]


def test_packing_keeps_every_token_once(spark, tokenizer):
    texts = odd_texts()
    rows = packing.pack_documents(documents(spark, texts), tokenizer, 1, 256).collect()
    whole, sequences = _ids(tokenizer, texts, 1), {}
    got = [[None] * len(x) for x in whole]
    for r in rows:
        assert r.doc_tokens == len(whole[r.doc_id]) and r.length > 0
        got[r.doc_id][r.start : r.start + r.length] = np.frombuffer(r.tokens, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert got == whole and sum(r.length for r in rows) == sum(map(len, whole))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] & (ends[-1] - 1) == 0 and ends[-1] <= 256


def test_mix_meets_capped_targets(spark):
    sizes = [("a", 600), ("b", 3000), ("c", 90), (None, 2400)]
    docs = spark.createDataFrame([(s, k, "w " * (n // 30)) for s, n in sizes for k in range(30)], "source string, k int, text string")
    docs = docs.selectExpr("source", "text", "xxhash64(source, k) as doc_id").unionByName(spark.createDataFrame([("a", None, 1)], "source string, text string, doc_id long"))
    rows = mixing.mix_sources(docs).collect()
    # 150 % of 6,090 words by weights 3, 1, 2, 3: a and c reach twice their size, then NULL does too.
    want = {"a": 1200, "c": 180, None: 4800, "b": 9135 - 1200 - 180 - 4800}
    for source, target in want.items():
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(target) and abs(sum(r.taken for r in own) - target) <= own[0].source_size / 60 + 1
    assert sorted(rows, key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)
    assert mixing.mixed_documents(docs).count() == sum(r.times for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_rules_order_never_changes_the_verdict(spark):
    docs = documents(spark, [*odd_texts(), prose(80, 9).upper().replace(" ", "!! ")])
    verdicts = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    kept = {r.doc_id for r in quality_rules.keep_good(docs, quality_rules.RULES[::-1]).collect()}
    assert kept == {k for k, r in verdicts.items() if r.kept} and {7, 14, 20} <= kept and not {0, 1, 16, 17, 22} & kept
    assert (verdicts[16].n_dup_lines, verdicts[16].n_repeat_words, verdicts[17].n_symbols) == (39, 80, 300)
    assert quality_rules.judged(docs.limit(0)).count() == 0


def test_licences_in_any_spelling(spark):
    mit = "The MIT Licence\n\nCopyright © 2020-2024 Somebody & Co.\nAll rights reserved.\n\n" + LICENCES["MIT"].upper().replace(",", " ;\n").replace("SUBLICENSE", "sub-licence")
    docs = documents(spark, [mit, LICENCES["ISC"], LICENCES["ISC"] + " more", None, "", "...", LICENCES["MIT"]])
    found = {r.doc_id: r.licence for r in licence_scan.scan_licences(docs, licence_scan.known_licences(spark)).collect()}
    assert found == {0: "MIT", 1: "ISC", 2: None, 3: None, 4: None, 5: None, 6: "MIT"}


def test_long_licences_in_any_spelling(spark):
    long = long_licences()
    broken = [text.replace(",", " ;\n") for _, text in long]
    named = dict(sorted(long, key=lambda x: len(x[1])))
    filled = named["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Somebody").replace("http:", "https:")
    moved = named["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307")
    assert filled != named["Apache-2.0"] and moved != named["GPL-2.0"]
    docs = documents(spark, [*broken, filled, moved, named["GPL-3.0"][:-200]])
    found = [r.licence for r in licence_scan.scan_licences(docs, licence_scan.known_licences(spark)).orderBy("doc_id").collect()]
    assert found == [*(name for name, _ in long), "Apache-2.0", "GPL-2.0", None]


def test_top_k_breaks_ties_by_id_and_skips_bad_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(k, [float(x) for x in rng.integers(-2, 3, 3)]) for k in range(300)]
    rows += [(300, None), (301, [1.0, None, 0.0]), (302, [float("nan"), 0.0, 0.0]), (303, [float("inf")] * 3), (304, []), (2**62, [2.0, 2.0, 2.0]), (-5, [2.0, 2.0, 2.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    good = {k: np.floor(256 * np.array([*v, 0, 0, 0][:3])) for k, v in rows if v is not None and None not in v and np.isfinite(v).all()}
    found = topk.top_k(spark, table.where("id % 50 = 0 or id > 299"), table, 7).collect()
    want = []
    for q in [k for k in good if k % 50 == 0 or k > 299]:
        best = sorted((-int(good[q] @ v), k) for k, v in good.items() if k != q)[:7]
        want += [(q, r, k, -s) for r, (s, k) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == sorted(want)
    assert topk.top_k(spark, table.limit(0), table).count() == 0 and topk.top_k(spark, table.where("id < 2"), table.where("id < 2")).count() == 6


def test_top_k_counts_repeated_rows_once(spark):
    rows = [(0, [1.0, 0.0]), *[(1, [9.0, 0.0])] * 5, *[(k, [float(9 - k), 0.0]) for k in range(2, 8)], (2, [7.0, 1.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = topk.top_k(spark, table.where("id = 0"), table, 5, 1).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 9), (2, 2, 7), (3, 2, 7), (4, 3, 6), (5, 4, 5)]


def test_models_on_held_out_documents(spark):
    """Made-up junk and insults; every measure is taken on documents that no model saw."""
    texts, labels = [], []
    for k in range(600):
        bad, toxic, text = k % 5 == 0, k % 4 == 0, prose(120, 1000 + k)
        text = text.replace("a", "a###") if bad else text
        texts.append(" ".join(w + (" grobblewock" if toxic and j % 25 == 3 else "") for j, w in enumerate(text.split(" "))))
        labels.append((k, int(not bad), int(toxic)))
    docs, truth = documents(spark, [*texts, None, ""]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for score, column in ((rank_quality, 1), (score_toxicity, 2)):
        rows = {r.doc_id: r for r in score(docs, truth).collect()}
        judged = [(rows[x[0]].predicted, x[column]) for x in labels if rows[x[0]].held_out]
        assert len(rows) == 602 and len(judged) > 100 and np.mean([a == b for a, b in judged]) > 0.95
        assert all(0 <= r.score <= 1 for r in rows.values())
        assert score(docs, truth.limit(0)).count() == 602 and score(docs.limit(0), truth).count() == 0
