import pytest

import corpus_pipeline
from trendlearn.llm import queries
from trendlearn.llm.language_id import fit_profiles
from trendlearn.llm.tables import read_table

COLUMNS = {
    queries.identified_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.secret_spans: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string"
    ),
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    queries.shard_slots: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
        "grown_shard:int"
    ),
    queries.cosine_neighbors: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.token_digests: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.source_mix: (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,copies:int"
    ),
    queries.near_duplicate_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.top_inner_products: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    corpus_pipeline.run: (
        "doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint,token_ids:array<int>,"
        "n_tokens:bigint"
    ),
}


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    docs = spark.sql(
        "SELECT 1L doc_id, string(X'61FF2062') text, 'en' lang, '' source, 4L n_chars"
    )
    assert fit_profiles(docs).identify(docs).select("lang_pred").first() == ("en",)
    assert corpus_pipeline.encode_tokens(spark, docs, "").first().text == "a\ufffd b"
