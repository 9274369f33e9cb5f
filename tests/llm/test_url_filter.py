import random

import pytest
from quayside.llm.url_filter import ALLOW, BLOCK, with_url_verdicts
from tests.support import collect_multiset, get_physical_plan, table

RULES_SCHEMA = "rule string, verdict string"


def brute_force_rule_match(host, path, rules):
    matching_rules = [
        (rule_host.count("."), len(rule_path), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=(BLOCK, None))
    return host, path, rule, verdict


@pytest.mark.parametrize("max_trie_bytes", [2**28, 8000])
def test_verdicts_match_brute_force_with_single_or_split_trie(spark, max_trie_bytes):
    rng = random.Random(10)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(
            f"/{segment}"
            for segment in rng.choices(["", "x", "xy", "X"], k=rng.randrange(3))
        )

    rules = [(*generate_host_and_path(), rng.choice([ALLOW, BLOCK])) for _ in range(60)]
    host_path_pairs = {generate_host_and_path() for _ in range(600)}
    verdicts_df = with_url_verdicts(
        table(
            spark,
            "url string",
            [(f"https://{host.upper()}{path}?x=/",) for host, path in host_path_pairs],
        ),
        table(
            spark,
            RULES_SCHEMA,
            [(host.upper() + path, verdict) for host, path, verdict in rules],
        ),
        BLOCK,
        max_trie_bytes,
    )
    assert collect_multiset(verdicts_df.drop("url")) == {
        brute_force_rule_match(*pair, rules): 1 for pair in host_path_pairs
    }
    assert "Exchange" not in get_physical_plan(verdicts_df)


def test_block_takes_precedence_on_tie_and_unknown_verdict_raises(spark):
    urls_df = table(spark, "url string", [("http://a.net/",)])
    assert (
        with_url_verdicts(
            urls_df, table(spark, RULES_SCHEMA, [("net/", ALLOW), ("net/", BLOCK)])
        )
        .first()
        .verdict
        == BLOCK
    )
    assert (
        with_url_verdicts(urls_df, table(spark, RULES_SCHEMA, [])).first().verdict
        == ALLOW
    )
    with pytest.raises(ValueError, match="maybe"):
        with_url_verdicts(urls_df, table(spark, RULES_SCHEMA, [("net/", "maybe")]))
