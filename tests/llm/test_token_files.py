import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from orderwash.llm import token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_NAME)


def test_files_hold_the_ids_of_whole_texts_in_id_order(spark, odd_docs, odd_rows, tmp_path):
    token_files.write_token_files(odd_docs, FILE, str(tmp_path / "ids"))
    got = {r.doc_id: r for r in token_files.read_token_index(spark, str(tmp_path / "ids"), "ids").collect()}
    tokenizer, start = Tokenizer.from_file(FILE), 0
    assert len(got) == len(odd_rows)
    for doc_id, text, _ in sorted(odd_rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids) == (start, len(ids), ids)
        start += len(ids)


def test_checksums(spark, odd_docs, tmp_path):
    token_files.write_token_files(odd_docs, FILE, str(tmp_path / "ids"))
    files = spark.read.parquet(str(tmp_path / "ids"))
    sums = {r.doc_id: r.ids_crc32 for r in token_files.id_checksums(files.select("doc_id", "ids")).collect()}
    for r in files.collect():
        assert sums[r.doc_id] == zlib.crc32(np.array(r.ids, "<u4").tobytes())


def test_lengths_are_read_without_the_ids(spark, odd_docs, tmp_path):
    token_files.write_token_files(odd_docs, FILE, str(tmp_path / "ids"))
    plan = token_files.read_token_index(spark, str(tmp_path / "ids"))._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in plan.split("ReadSchema")[1].splitlines()[0]


def test_empty_table(spark, no_docs, tmp_path):
    token_files.write_token_files(no_docs, FILE, str(tmp_path / "ids"))
    assert token_files.read_token_index(spark, str(tmp_path / "ids"), "ids").count() == 0


def test_many_lines_without_a_blank():
    encoder = token_files.text_encoder(open(FILE, encoding="utf-8").read())
    tokenizer = Tokenizer.from_file(FILE)
    for text in ("\n".join(map(str, range(5_000))), "x.\n" * 3_000 + "y", "été,\nΩмир ſß. ǅ 漢字\nａ١ ٣"):
        assert encoder(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
