"""Property tests: upsert against a dictionary model, CSV round trips of arbitrary text."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from newsrelay.operators import store as S
from newsrelay.schemas import ARTICLE_TABLE_SCHEMA

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
texts = st.one_of(st.none(), st.text(alphabet=st.characters(
    blacklist_categories=["Cs"], blacklist_characters="\x00"), max_size=12))
ids = st.integers(min_value=1, max_value=8)


@SETTINGS
@given(st.dictionaries(ids, st.tuples(texts, st.one_of(st.none(), st.integers(-1, 4)))),
       st.dictionaries(ids, texts))
def test_upsert_matches_dictionary_model(spark, stored, updates):
    target = spark.createDataFrame([(k, a, None, None, None, t) for k, (a, t) in stored.items()],
                                   ARTICLE_TABLE_SCHEMA)
    upd = spark.createDataFrame(list(updates.items()), "id long, author string")
    model = {k: {"author": a, "topic": t} for k, (a, t) in stored.items()}
    for k, a in updates.items():
        model.setdefault(k, {"author": None, "topic": None})["author"] = a
    got = {r["id"]: {"author": r["author"], "topic": r["topic"]}
           for r in S.upsert_columns(target, upd).collect()}
    assert got == model
