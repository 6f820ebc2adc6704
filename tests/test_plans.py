"""Physical plans: work stays in the JVM, scans are pruned, bounded sides are broadcast."""

import pytest

from wordsift.plans import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("name", ["pattern_census", "pattern_funnel", "length_stats", "rule_flags",
                                  "pattern_overlap", "policy_pass_rates", "screen_pattern_counts"])
def test_one_scan_no_python(spark, plan_of, root, name):
    plan = plan_of(getattr(jobs, name)(spark, root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan


def test_containment_broadcasts_top_words(spark, plan_of, root):
    plan = plan_of(jobs.top_word_containment(spark, root))
    assert "BroadcastNestedLoopJoin" in plan and "BroadcastExchange" in plan
    assert "TakeOrderedAndProject" in plan


def test_filters_reach_the_scan(spark, plan_of, root):
    assert "PushedFilters: [IsNotNull(value), StringContains(value,love)]" in plan_of(
        jobs.filter_contains(spark, root))
    assert "PushedFilters: [IsNotNull(loaded_at), LessThan(loaded_at," in plan_of(jobs.corpus_as_of(spark, root))


@pytest.mark.parametrize("name", ["length_histogram", "top_word_containment", "source_overlap", "policy_pass_by_source",
                                  "new_values_per_batch"])
def test_corpus_scanned_once(spark, plan_of, root, name):
    df = getattr(jobs, name)(spark, root)
    df.collect()
    final = plan_of(df).split("Initial Plan")[0]
    assert final.count("FileScan parquet") <= 1


def test_per_source_top_k_limits_before_shuffle(spark, plan_of, root):
    plan = plan_of(jobs.top_values_by_source(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dedup_is_a_hash_aggregate(spark, plan_of, root):
    plan = plan_of(jobs.word_counts(spark, root))
    assert "SortAggregate" not in plan
