"""Detect the license of every file in a directory tree using only Spark SQL.

License notices anywhere in a file, and whole license files, are matched against templates by the
cosine similarity of their sparse TF-IDF vectors. A file without its own notice inherits the license
of the nearest ancestor directory that contains a license file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, broadcast, col, expr, lit, posexplode

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.llm.license_templates import FALLBACK_LICENSE, TEMPLATES
from bondsieve.operators.skew import SaltedJoin
from bondsieve.storage.scratch import materialize

Templates = Mapping[str, Sequence[str]]

# Reported for a license file whose text matches no template.
UNRECOGNISED = "NOASSERTION"

_TERMS_EXPR = r"regexp_extract_all(text, r'[a-z0-9]++(?:(?<=[0-9])\.[0-9]+)?', 0)"
# A line without letters or digits ends a paragraph, even inside a comment block.
_PASSAGE_SEPARATORS = (r"\n[^\n\p{L}\p{N}]*+\n", r"\n", r"\.\s")
# Code and data file extensions. These are never treated as license files, regardless of name.
_SOURCE_EXTENSIONS = """
    c cc cpp cs css csv go h hpp java js json jsx kt lua php pl py pyc r rb rs scala sh sql swift
    toml ts tsx xml yaml yml
""".split()
_LICENSE_FILE_PATTERN = rf"(?i)(^|/)(?![^/]*\.({'|'.join(_SOURCE_EXTENSIONS)})$)((un)?licen[cs]e|copying)([-_.][^/]*)?$"


def scan_licenses(
    files_df: DataFrame, templates: Templates = TEMPLATES, min_similarity: float = 0.6
) -> DataFrame:
    """Return the `license` and its provenance for each row of `files_df` (`doc_id`, `path`, `text`).

    `basis` is `notice` or `license_file` for a match in the file itself, `inherited` for a match in
    the nearest ancestor license file, and otherwise `none`, with the other result columns null.
    `found_in` is the path of the matching file and `similarity` is the cosine similarity. An
    unmatched license file is reported as NOASSERTION and still overrides those higher in the tree.
    The most similar match is chosen, with ties broken by license name and then path. A bare
    "all rights reserved" notice has lower priority than any license in the same file and, unless it
    is in a license file, than an inherited license.

    Null or empty text has no notice, and long text is never truncated. A row with a null path
    neither inherits nor propagates a license. Rows with null or duplicate ids are scanned normally.
    Empty input produces empty output.
    """
    texts_df = files_df.selectExpr(
        "doc_id",
        "path",
        "lower(coalesce(text, '')) AS text",
        "xxhash64(doc_id, path, text) AS file",
        f"coalesce(path RLIKE r'{_LICENSE_FILE_PATTERN}', false) AS is_license_file",
    )
    file_metadata = materialize(texts_df.drop("text"))
    similarities_df = _compute_similarities(
        texts_df, file_metadata.rows, templates, min_similarity
    )
    matches_df = similarities_df.filter(col("similarity") >= min_similarity)
    rank_expr = f"struct(int(license = '{FALLBACK_LICENSE}') AS tier, -similarity AS gap, license)"
    best_matches_df = aggregate_by(matches_df, ["file"], own=f"min({rank_expr})")
    unmatched_expr = (
        f"struct(2 AS tier, double(NULL) AS gap, '{UNRECOGNISED}' AS license)"
    )
    detected_df = materialize(
        with_columns(
            file_metadata.frame.join(best_matches_df, "file", "left"),
            own=f"coalesce(own, if(is_license_file, {unmatched_expr}, NULL))",
            folder="left(path, length(path) - length(substring_index(path, '/', -1)))",
        )
    ).frame
    nearest = materialize(_find_nearest_licenses(detected_df))
    joined_df = SaltedJoin(detected_df, ["folder"]).join(
        nearest.frame, nearest.rows, "left"
    )
    prefer_inherited = "own.tier = 1 AND above.own.tier = 0 AND NOT is_license_file"
    return with_columns(joined_df, own=f"if({prefer_inherited}, NULL, own)").selectExpr(
        "doc_id",
        "path",
        "coalesce(own, above.own).license AS license",
        "-coalesce(own, above.own).gap AS similarity",
        """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'notice'
                WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END AS basis""",
        "if(own IS NULL, above.path, path) AS found_in",
    )


def _find_nearest_licenses(files_df: DataFrame) -> DataFrame:
    """Return, as `above`, the best license file in each `folder` or its nearest ancestor with one."""
    license_files_df = files_df.filter("is_license_file")
    licenses = materialize(
        aggregate_by(
            license_files_df, ["folder AS ancestor"], best="min(struct(own, path))"
        )
    )
    ancestors_expr = """explode(transform(split(folder, '/'), (name, depth) ->
        if(depth = 0, '', substring_index(folder, '/', depth) || '/'))) AS ancestor"""
    ancestors_df = (
        files_df.select("folder").distinct().selectExpr("folder", ancestors_expr)
    )
    inherited_df = SaltedJoin(ancestors_df, ["ancestor"]).join(
        licenses.frame, licenses.rows
    )
    return aggregate_by(
        inherited_df, ["folder"], above="max_by(best, length(ancestor))"
    )


def _compute_similarities(
    texts_df: DataFrame, count: int, templates: Templates, min_similarity: float
) -> DataFrame:
    """Return `file`, `license` and `similarity` for all passages that could reach `min_similarity`.

    If a template contains its license name (the first part of the identifier), the passage must
    contain it too. This avoids false positives such as "released under this license", which is
    similar to the MIT notice. A single word without digits, such as the German "mit", is also
    rejected unless it is in a license file or matches a whole template.

    Terms outside the template vocabulary only increase a passage's vector norm, and use the median
    IDF of the template terms. The size of every broadcast is bounded by the templates.
    """
    template_rows = [
        [name, text.lower()]
        for name, variants in templates.items()
        for text in variants
    ]
    templates_df = texts_df.sparkSession.range(1).select(posexplode(lit(template_rows)))
    template_terms_df = _compute_term_frequencies(
        templates_df.selectExpr(
            "pos AS template", "col[0] AS license", "col[1] AS text"
        )
    )
    idf = materialize(
        _compute_idf(texts_df, count, template_terms_df, len(template_rows)),
        usual="median(idf)",
    )
    is_license_name = "term = lower(substring_index(license, '-', 1))"
    weights_df = template_terms_df.join(broadcast(idf.frame), "term").selectExpr(
        "term",
        "template",
        "license",
        "tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template)) AS template_weight",
        f"{is_license_name} OR NOT bool_or({is_license_name}) OVER (PARTITION BY template) AS identifies",
    )
    postings_df = materialize(weights_df).frame
    passages_df = _extract_passages(
        texts_df, _select_prefilter_terms(postings_df, min_similarity)
    )
    weighted_df = with_columns(
        _compute_term_frequencies(passages_df).join(
            broadcast(idf.frame), "term", "left"
        ),
        weight=f"tf * coalesce(idf, {idf.figures['usual']}D)",
    )
    passage_keys = ["file", "is_license_file", "passage"]
    passage_window = f"OVER (PARTITION BY {', '.join(passage_keys)})"
    vectors_df = with_columns(
        weighted_df,
        weight=f"weight / sqrt(sum(weight * weight) {passage_window})",
        lone_word=f"count(*) {passage_window} = 1 AND term NOT RLIKE '[0-9]'",
    )
    return aggregate_by(
        vectors_df.join(broadcast(postings_df), "term"),
        [*passage_keys, "lone_word", "template", "license"],
        similarity="round(sum(weight * template_weight), 9)",
        identified="bool_or(identifies)",
    ).filter("identified AND (NOT lone_word OR is_license_file OR similarity = 1)")


def _select_prefilter_terms(postings_df: DataFrame, min_similarity: float) -> list[str]:
    """Return prefilter terms such that every matching passage contains at least one.

    Each template contributes its license name if passages must contain it, and otherwise its
    highest-weighted terms. Cosine similarity is bounded by the norm of the template vector over the
    shared terms, so the remaining terms cannot reach `min_similarity` on their own. The tolerance
    accounts for the rounding of similarities.
    """
    bounds_df = with_columns(
        postings_df,
        named="NOT bool_and(identifies) OVER (PARTITION BY template)",
        reach="""sqrt(sum(pow(template_weight, 2))
            OVER (PARTITION BY template ORDER BY template_weight, term))""",
    )
    is_prefilter_term = col("identifies") & (
        col("named") | (col("reach") >= min_similarity - 1e-8)
    )
    return sorted(
        {
            row.term
            for row in bounds_df.filter(is_prefilter_term).select("term").collect()
        }
    )


def _extract_passages(texts_df: DataFrame, prefilter_terms: list[str]) -> DataFrame:
    """Extract the paragraphs, lines, sentences and whole license files with a prefilter term."""
    has_term = arrays_overlap(
        expr(_TERMS_EXPR), lit(prefilter_terms).cast("array<string>")
    )
    split_exprs = ", ".join(
        f"split(text, r'{separator}')" for separator in _PASSAGE_SEPARATORS
    )
    passages_expr = f"array_distinct(concat({split_exprs}, if(is_license_file, array(text), array())))"
    explode_expr = f"posexplode({passages_expr}) AS (passage, text)"
    return (
        texts_df.filter(has_term)
        .selectExpr("file", "is_license_file", explode_expr)
        .filter(has_term)
    )


def _compute_term_frequencies(passages_df: DataFrame) -> DataFrame:
    """Compute the log-scaled frequency `tf` of each `term` in `text`, keyed by the other columns."""
    keys = [name for name in passages_df.columns if name != "text"]
    terms_df = passages_df.dropDuplicates(keys).selectExpr(
        *keys, f"explode({_TERMS_EXPR}) AS term"
    )
    return aggregate_by(terms_df, [*keys, "term"], tf="1 + ln(count(*))")


def _compute_idf(
    texts_df: DataFrame, count: int, template_terms_df: DataFrame, template_count: int
) -> DataFrame:
    """Compute each template term's `idf`, which is high if it is rare in both files and templates."""
    vocab_df = aggregate_by(template_terms_df, ["term"], templates="count(*)")
    file_terms_df = texts_df.selectExpr(
        f"explode(array_distinct({_TERMS_EXPR})) AS term"
    )
    in_vocab_df = file_terms_df.join(broadcast(vocab_df), "term", "left_semi")
    return vocab_df.join(
        aggregate_by(in_vocab_df, ["term"], files="count(*)"), "term", "left"
    ).selectExpr(
        "term",
        f"""(1 + ln({count + 1} / (coalesce(files, 0) + 1)))
            * ln(1 + {template_count} / templates) AS idf""",
    )
