"""Quality rules for texts, judged for each text and for its whole host.

Measures of every text decide which rules it fails. A host whose texts mostly
fail a rule is rejected as a whole, with those of its texts that pass. Hosts
with few texts tell little, so their rates are drawn towards the mean of all
hosts, by as much as a beta distribution fitted to the hosts' rates says.

Everything here is made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words, a power of 2

# A text that fails one of these goes.
TEXT_RULES = {
    "short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
# Hosts are judged by these too.
HOST_RULES = TEXT_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}


def _with(value: Column, use) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measure_texts(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` and the measures of every whole text:

    - n_words: runs of characters other than white space (space, tab, line
      feed, vertical tab, form feed, carriage return)
    - word_chars: characters in words
    - n_symbols: characters of SYMBOLS
    - n_lines: lines with a word
    - n_dup_lines: those equal to an earlier line
    - n_repeat_words: words in windows of WINDOW words that the text holds
      twice or more

    A null text has none of these. Columns named like a measure can't be kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(SPACE)) != "")
    line_counts = _with(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("different")))
    # Cut at each single space, the parts tell how many spaces there are too.
    word_counts = _with(F.split(text, f"[{SPACE}]"), lambda parts: _with(
        F.transform(F.array_remove(parts, ""), lambda word: F.xxhash64(word)), lambda hashes: F.struct(
            F.size(hashes).alias("all"), (F.size(parts) - 1).alias("spaces"), _repeated_words(hashes).alias("repeated"))))
    measured = docs.select(*keep, F.length(text).alias("_chars"), F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
                           line_counts.alias("_lines"), word_counts.alias("_words"))
    columns = {"n_words": "_words.all", "word_chars": F.col("_chars") - F.col("_words.spaces"), "n_symbols": "n_symbols", "n_lines": "_lines.all",
               "n_dup_lines": F.col("_lines.all") - F.col("_lines.different"), "n_repeat_words": "_words.repeated"}
    return measured.select(*keep, *((F.col(c) if isinstance(c, str) else c).cast("long").alias(name) for name, c in columns.items()))


def _joined_with(distance: int):
    """Hashes of each element with the one that far behind it."""
    return lambda found: F.transform(found, lambda own, at: F.xxhash64(own, F.get(found, at + distance)))


def _repeated_words(hashes: Column) -> Column:
    """How many places of an array lie in windows that occur twice or more."""
    # Hashes of 1, 2, 4 and then 8 neighbours; the last ones lack some.
    windows, width = hashes, 1
    while width < WINDOW:
        windows = _with(windows, _joined_with(width))
        width *= 2
    windows = F.slice(windows, F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))

    def covered(windows: Column) -> Column:
        in_order = F.sort_array(F.transform(windows, lambda x, at: F.struct(x.alias("x"), at.alias("at"))))
        repeated = _with(in_order, lambda found: F.filter(found, lambda own, i: (
            own["x"].eqNullSafe(F.get(found, i - 1)["x"]) | own["x"].eqNullSafe(F.get(found, i + 1)["x"]))))
        places = F.sort_array(F.transform(repeated, lambda own: own["at"]))
        return _with(places, lambda found: F.aggregate(
            F.transform(found, lambda at, i: F.least(F.get(found, i + 1) - at, F.lit(WINDOW))), F.lit(0), lambda total, n: total + n))

    # Sorting is for the few texts that repeat anything.
    return _with(windows, lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0))


def host_rates(measured: DataFrame, host_col: str, rules: dict[str, str] = HOST_RULES) -> DataFrame:
    """(host, n_texts, and for each rule the share of the host's texts that
    fail it, as far as their number tells).

    A host with n texts, f of them failing, has the rate (f + s * mean) / (n +
    s). The strength s of the beta prior comes from how much more the hosts'
    shares differ than chance would make them (method of moments); if they do
    not, every host has the mean. Rows without a host are left out.
    """
    counts = (measured.filter(F.col(host_col).isNotNull()).groupBy(host_col)
              .agg(F.count("*").alias("n_texts"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items())))
    total = counts.agg(F.count("*").alias("hosts"), F.sum("n_texts").alias("texts"), F.sum(F.col("n_texts") ** 2).alias("squares"), *(
        F.struct(F.sum(name).alias("failed"), F.sum(F.col(name) ** 2 / F.col("n_texts")).alias("spread")).alias(name)
        for name in rules)).first()
    rates = []
    for name in rules:
        mean, strength = _beta_prior(total["hosts"], total["texts"] or 0, total["squares"] or 0, *(x or 0 for x in total[name]))
        rates.append(((F.col(name) + strength * mean) / (F.col("n_texts") + strength)).alias(name))
    return counts.select(host_col, "n_texts", *rates)


def _beta_prior(hosts: int, texts: int, squares: float, failed: int, spread: float) -> tuple[float, float]:
    """Mean and strength (the sum of its two parameters) of the beta
    distribution of the hosts' rates. spread is the sum of failed^2 / n."""
    mean = failed / max(texts, 1)
    by_chance = mean * (1 - mean)
    room = by_chance * (texts - squares / max(texts, 1) - (hosts - 1))
    share = (spread - texts * mean ** 2 - by_chance * (hosts - 1)) / room if room > 0 else 0
    return mean, 1 / min(max(share, 1e-9), 1) - 1


def judge_texts(measured: DataFrame, host_col: str, max_rate: float = 0.75, text_rules: dict[str, str] = TEXT_RULES,
                host_rules: dict[str, str] = HOST_RULES) -> DataFrame:
    """Measured texts with two more columns: base_failed, whether the text
    fails one of its own rules, and kept, whether it passes them and its host
    does not fail any rule at a rate above max_rate.

    A text without a host is judged by its own rules. Measures are used
    twice; store them before if they are dear.
    """
    rates = host_rates(measured, host_col, host_rules)
    worst = F.greatest(*host_rules, F.lit(0.0))
    rejected = rates.filter(worst > max_rate).select(F.col(host_col).alias("_host"), F.lit(True).alias("_rejected"))
    failed = F.expr(" or ".join(f"({rule})" for rule in text_rules.values()))
    return (measured.join(rejected, F.col(host_col) == F.col("_host"), "left")
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("_rejected").isNull())
            .drop("_host", "_rejected"))
