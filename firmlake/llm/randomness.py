"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.columns import constant_array, let, text_or_empty
from firmlake.llm.frames import sample_labelled_documents

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# State 0 represents both the start of a token and any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
# Fraction of each state's probability mass spread uniformly to avoid zero-probability transitions.
_SMOOTHING = 0.05
_SAMPLES_PER_TEXT = 20
# Words that commonly appear in source code identifiers.
_CODE_WORDS = """
    abstract access account adapter add address application array async attribute authentication
    base buffer build by cache callback change check child class client column command component
    config connection content context controller count create current data database default delete
    dependency description display document download element enable error event exception execute
    factory field file filter find format from function generate get global group handler header
    helper http image implementation index initialize input instance interface item java json key
    length library list listener load local lock manager maximum message method model module name
    network new node number object offset option output package page parameter parse path position
    process project property provider proxy public query queue read register remove request resource
    response result return row save schema search security select server service session set size
    source start state status stream string support system table test text thread time to type
    update user utility validate value version view widget window with worker write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios (random vs. ordinary), in hundredths of a nat."""

    ratios: tuple[int, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio in nats; positive values suggest it is random."""
        ratio_table = constant_array(self.ratios, "int")
        zero = F.lit(0).cast("long")
        return (
            F.aggregate(
                _encode_transitions(token),
                zero,
                lambda acc, i: acc + F.get(ratio_table, i),
            )
            / 100
        )


def _encode_transitions(token: Column) -> Column:
    """Encode each character transition as an index into the flattened transition matrix."""
    states = F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET))
    )
    return let(
        states,
        lambda path: F.transform(
            path,
            lambda state, i: F.coalesce(F.get(path, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        ),
    )


def fit_randomness(samples: DataFrame) -> RandomnessModel:
    """Fit the model from the transition counts of samples with `token` and `is_random` columns.

    Samples with a null value or an empty token are ignored; a class without samples gets a uniform
    distribution. Only the two transition tables, whose size is bounded by the alphabet, are
    collected to the driver.
    """
    valid_samples = samples.select("token", "is_random").dropna().filter("token != ''")
    transitions = valid_samples.select(
        "is_random", F.explode(_encode_transitions(F.col("token"))).alias("step")
    )
    counts: Counter = Counter()
    state_totals: Counter = Counter()
    for is_random, step, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, step] = count
        state_totals[is_random, step // _NUM_STATES] += count

    def estimate_prob(is_random: bool, step: int) -> float:
        prob = (counts[is_random, step] + 1 / _NUM_STATES) / (
            state_totals[is_random, step // _NUM_STATES] + 1
        )
        return (1 - _SMOOTHING) * prob + _SMOOTHING / _NUM_STATES

    log_ratios = (
        math.log(estimate_prob(True, step) / estimate_prob(False, step))
        for step in range(_NUM_STATES**2)
    )
    return RandomnessModel(tuple(round(100 * ratio) for ratio in log_ratios))


def generate_training_samples(
    documents: DataFrame, max_examples: int = 2_000
) -> DataFrame:
    """Generate synthetic training samples for a corpus that has no labelled secrets.

    Negative samples are identifiers in common naming styles, built from common source code words
    and the words of at most `max_examples` documents. Positive samples are hashes in common key
    encodings.
    """
    dummy_labels = documents.select("doc_id", F.lit(False).alias("label"))
    sampled_docs = sample_labelled_documents(
        documents.select("doc_id", "text"), dummy_labels, max_examples
    )
    word_pattern = r"(?<![A-Za-z0-9+/])[A-Za-z]{2,24}(?![A-Za-z0-9+/])"
    corpus_vocab = sampled_docs.select(
        F.xxhash64("text").alias("seed"),
        F.regexp_extract_all(text_or_empty(), F.lit(word_pattern), 0),
    )
    code_words = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    code_vocab = documents.sparkSession.range(max_examples // 2).select(
        "id", code_words
    )
    vocabularies = corpus_vocab.union(code_vocab).toDF("seed", "words")

    def sample_phrase(sample_id: Column) -> Column:
        seed = F.xxhash64("seed", sample_id)
        vocab_size = F.greatest(F.size("words"), F.lit(1))
        indices = [F.pmod(F.hash(seed, F.lit(i)), vocab_size) for i in range(3)]
        words = F.array(*(F.lower(F.get("words", index)) for index in indices))
        return F.struct(seed.alias("seed"), F.array_join(words, " ").alias("phrase"))

    sample_ids = F.sequence(F.lit(1), F.lit(_SAMPLES_PER_TEXT))
    phrases = vocabularies.select(
        F.inline(F.transform(sample_ids, sample_phrase))
    ).filter("phrase != ''")
    tokens = F.create_map(
        F.lit(False), _generate_identifier(), F.lit(True), _generate_random_key()
    )
    return phrases.select(F.explode(tokens).alias("is_random", "token"))


def _choose_style(styles: list[str]) -> Column:
    return F.expr(f"elt(1 + int(pmod(seed, {len(styles)})), {', '.join(styles)})")


def _generate_identifier() -> Column:
    return _choose_style(
        [
            "replace(phrase, ' ')",
            "replace(initcap(phrase), ' ')",
            "left(phrase, 1) || substring(replace(initcap(phrase), ' '), 2)",
            "translate(phrase, ' ', '_')",
            "translate(phrase, ' ', '-')",
            "translate(phrase, ' ', '/')",
            "upper(translate(phrase, ' ', '_'))",
            "translate(phrase, ' ', '_') || '_' || pmod(hash(seed), 3000)",
            "concat_ws('-', pmod(seed, 1000000000000), pmod(hash(seed), 100))",
        ]
    )


def _generate_random_key() -> Column:
    hexadecimal = "sha2(string(seed), 256)"
    base64 = f"left(base64(unhex({hexadecimal})), 40)"
    alphanumeric = f"translate({base64}, '+/', '')"
    return _choose_style(
        [
            f"left({hexadecimal}, 32)",
            f"upper(left({hexadecimal}, 16))",
            base64,
            f"translate({base64}, '+/', '-_')",
            f"lower({alphanumeric})",
            f"upper({alphanumeric})",
        ]
    )
