import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymap.llm import queries
from tallymap.llm.mixing import (
    fixed_weights,
    mix_sources,
    compute_sampling_rates,
    tempered_weights,
)
from tallymap.session import literal_table
from tests.llm.corpus import with_clashing_columns
from tests.support import to_multiset, physical_plan

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 6000 + ["books"] * 2999 + [None] + ["spam"] * 1000
    return literal_table(
        spark,
        [(doc_id, "abc", source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )


def test_computes_sampling_rates_from_sizes_and_weights(spark):
    docs = literal_table(
        spark, [(1, "x" * 7, "a"), (2, None, "a"), (3, "", None)], SCHEMA
    )
    rates = {
        row.source: row[1:]
        for row in compute_sampling_rates(
            docs, tempered_weights(0.5), epochs=1.2
        ).collect()
    }
    assert rates == {
        "a": pytest.approx((9, 0.75, 1.0)),
        None: pytest.approx((1, 0.25, 3.0)),
    }


def test_output_is_poisson_sampled_and_shuffled(docs):
    weights = fixed_weights({"web": 3, "books": 4.5, None: 2.5, "absent": 7})
    mixed = mix_sources(docs, weights)
    assert not re.search("Python|Arrow", physical_plan(mixed))
    rows = mixed.select("row.doc_id", "row.source", "copy").collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"web": 3000, "books": 4500, None: 2500}, rel=0.07
    )

    copy_counts = Counter(row.doc_id for row in rows)
    assert sorted(row[::2] for row in rows) == [
        (key, copy) for key in sorted(copy_counts) for copy in range(copy_counts[key])
    ]
    histogram = Counter(copy_counts[doc_id] for doc_id in range(6000, 8999))
    for count in range(6):
        assert histogram[count] / 2999 == pytest.approx(
            math.exp(-1.5) * 1.5**count / math.factorial(count), abs=0.025
        )
    assert abs(np.corrcoef([row.doc_id for row in rows], range(len(rows)))[0, 1]) < 0.05


def test_mix_depends_on_seed_but_not_partitioning(docs):
    mixed = mix_sources(docs, tempered_weights()).collect()
    assert mixed == mix_sources(docs.repartition(5), tempered_weights()).collect()
    assert mixed != mix_sources(docs, tempered_weights(), seed=1).collect()


def test_handles_edge_cases(spark):
    rows = [(None, None, None), (1, "", "a"), (1, "", "a"), (2, "long " * 200_000, "a")]
    docs = with_clashing_columns(literal_table(spark, rows, SCHEMA))
    assert set(
        to_multiset(mix_sources(docs, tempered_weights(1), epochs=12).select("row.*"))
    ) == set(to_multiset(docs))
    assert mix_sources(docs, fixed_weights({})).isEmpty()
    assert mix_sources(docs.limit(0), tempered_weights()).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        fixed_weights({"a": -1})


def test_query_preserves_corpus_size(spark, medium_dir):
    input_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    mixed = queries.source_mix(spark, medium_dir)
    assert set(to_multiset(mixed.select(input_df.columns))) <= set(
        to_multiset(input_df)
    )
    assert mixed.agg(F.sum("n_chars")).first()[0] == pytest.approx(
        input_df.agg(F.sum("n_chars")).first()[0], rel=0.15
    )
