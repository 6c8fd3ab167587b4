"""Tests for license matching and inheritance on a synthetic directory tree."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter
from itertools import combinations
from statistics import median

import pytest

from bondsieve.llm.license_templates import TEMPLATES
from bondsieve.llm.licenses import scan_licenses
from tests.llm.corpus import sort_rows, random_text, with_conflicting_columns

MIT_TEXT = f"Copyright (c) 2020 Made-Up Authors\n\n{TEMPLATES['MIT'][2]}"


def files(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, path string, text string")
    return with_conflicting_columns(df)


def as_comment(text: str) -> str:
    return textwrap.indent(textwrap.fill(" ".join(text.split()), 200), "# ")


def term_counts(text: str) -> Counter[str]:
    return Counter(re.findall(r"[a-z0-9]*[0-9]\.[0-9]+|[a-z0-9]+", text.lower()))


def best_license_matches(texts: list[str]) -> list[tuple[str | None, float | None]]:
    """Return each text's best (license, cosine similarity) over all passage-template pairs."""
    template_texts = [
        (name, text) for name, variants in TEMPLATES.items() for text in variants
    ]
    doc_freq = Counter(term for text in texts for term in term_counts(text))
    template_freq = Counter(
        term for _, text in template_texts for term in term_counts(text)
    )
    idf = {
        term: (1 + math.log((len(texts) + 1) / (doc_freq[term] + 1)))
        * math.log(1 + len(template_texts) / count)
        for term, count in template_freq.items()
    }
    default_idf = median(idf.values())

    def vectorize(text: str) -> dict[str, float]:
        weights = {
            t: (1 + math.log(n)) * idf.get(t, default_idf)
            for t, n in term_counts(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    templates = [
        (name, name.lower().split("-")[0], vectorize(text))
        for name, text in template_texts
    ]

    def find_matches(text: str):
        for separator in (r"\n[^\n\w]*\n", r"\n", r"\.\s"):
            for passage in map(vectorize, re.split(separator, text)):
                is_single_word = len(passage) == 1 and min(passage).isalpha()
                for name, keyword, template in templates:
                    cosine = round(
                        sum(w * template.get(t, 0) for t, w in passage.items()), 9
                    )
                    passes_keyword_check = keyword in passage or keyword not in template
                    if (
                        cosine >= 0.6
                        and passes_keyword_check
                        and (cosine == 1 or not is_single_word)
                    ):
                        yield name == "LicenseRef-Proprietary", -cosine, name

    best_matches = (min(find_matches(text), default=None) for text in texts)
    return [(match[2], -match[1]) if match else (None, None) for match in best_matches]


def test_corrupted_notice_scores_match_brute_force(spark):
    rng, texts = random.Random(5), []
    template_texts = [text for variants in TEMPLATES.values() for text in variants]
    for doc_id in range(300):
        # Generate notices by dropping words from templates and inserting random line breaks.
        keep_prob = rng.uniform(0.3, 1)
        words = [
            word
            for word in rng.choice(template_texts).split()
            if rng.random() < keep_prob
        ]
        notice = "".join(
            word + rng.choice([" "] * 20 + ["\n", "\n\n"]) for word in words
        )
        texts.append(
            f"{random_text(doc_id, 20)}\n\n{notice}{random_text(-doc_id, doc_id % 3)}\n\n{random_text(doc_id + 1, 20)}"
        )
    rows = [(doc_id, f"{doc_id}/a.txt", text) for doc_id, text in enumerate(texts)]
    result = sorted(scan_licenses(files(spark, rows)).collect())
    expected_licenses, expected_similarities = zip(
        *best_license_matches(texts), strict=True
    )
    assert 30 < expected_licenses.count(None) < 270
    assert tuple(row.license for row in result) == expected_licenses
    assert [row.similarity for row in result] == pytest.approx(
        list(expected_similarities)
    )


def test_detects_every_template_in_header_after_all_rights_reserved(spark):
    cases = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    rows = [
        (
            doc_id,
            f"{doc_id}/a.py",
            f"# All rights reserved.\n#\n{as_comment(text)}\n\n{random_text(doc_id, 80)}",
        )
        for doc_id, (_, text) in enumerate(cases)
    ]
    result = sorted(scan_licenses(files(spark, rows)).collect())
    assert [(row.license, row.basis) for row in result] == [
        (name, "notice") for name, _ in cases
    ]


@pytest.mark.usefixtures("either_join")
def test_files_inherit_from_nearest_ancestor_license_file(spark):
    apache_notice = "Licensed under the Apache License, Version 2.0"
    trailing_notice = "Licensed under CC BY-NC 4.0."
    tree = [
        ("top.txt", random_text(1, 50), None, "none", None),
        ("a/LICENSE", MIT_TEXT, "MIT", "license_file", "a/LICENSE"),
        ("a/LICENSE.md", MIT_TEXT, "MIT", "license_file", "a/LICENSE.md"),
        ("a/license.py", None, "MIT", "inherited", "a/LICENSE"),
        (
            "a/b/c/deep.txt",
            "I lost my driving license on a bus",
            "MIT",
            "inherited",
            "a/LICENSE",
        ),
        (
            "a/b/own.txt",
            f"{random_text(2, 40_000)}\n{trailing_notice}",
            "CC-BY-NC-4.0",
            "notice",
            "a/b/own.txt",
        ),
        ("a/v/COPYING", apache_notice, "Apache-2.0", "license_file", "a/v/COPYING"),
        ("a/v/w/x.c", "", "Apache-2.0", "inherited", "a/v/COPYING"),
        ("a/v/w/x.c", "", "Apache-2.0", "inherited", "a/v/COPYING"),
        (
            "a/u/Licence.txt",
            random_text(3, 50),
            "NOASSERTION",
            "license_file",
            "a/u/Licence.txt",
        ),
        ("a/u/y.c", "y", "NOASSERTION", "inherited", "a/u/Licence.txt"),
        ("ab/z.c", "z", None, "none", None),
        (None, "no path", None, "none", None),
        (None, apache_notice, "Apache-2.0", "notice", None),
    ]
    result = scan_licenses(
        files(spark, [(None, path, text) for path, text, *_ in tree])
    )
    assert sort_rows(
        result.select("path", "license", "basis", "found_in").collect()
    ) == sort_rows((path, *expected) for path, _, *expected in tree)


def test_inheritance_in_random_tree_matches_naive_ancestor_lookup(spark):
    rng = random.Random(0)
    proprietary = "LicenseRef-Proprietary"
    texts = {
        "MIT": MIT_TEXT,
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        proprietary: "Copyright 2020 Acme. All rights reserved. See the LICENSE file.",
        None: random_text(4, 30),
    }
    folders = {
        "".join(rng.choices(["a/", "ab/", "license/"], k=n % 5)) for n in range(150)
    }
    license_filenames = [
        "LICENSE",
        "LICENSE.MIT",
        "COPYING.LIB",
        "licence-2.0.txt",
        "UNLICENSE",
    ]
    folder_licenses = {
        name: rng.choice(list(texts)) for name in rng.sample(sorted(folders), 25)
    }
    rows, expected = [], {}
    for folder, name in folder_licenses.items():
        rows.append((None, folder + rng.choice(license_filenames), texts[name]))
        expected[rows[-1][1]] = name or "NOASSERTION"
    for folder in sorted(folders):
        nearest = max(filter(folder.startswith, folder_licenses), key=len, default=None)
        inherited = (
            None if nearest is None else folder_licenses[nearest] or "NOASSERTION"
        )
        for filename in ("main.c", "license_check.py", "LICENSE.json", "licensed.txt"):
            declared = rng.choice([*texts, None])
            rows.append((None, folder + filename, texts[declared]))
            is_overridden = declared == proprietary and inherited in (
                "MIT",
                "Apache-2.0",
            )
            expected[folder + filename] = (
                inherited if declared is None or is_overridden else declared
            )
    assert (
        dict(scan_licenses(files(spark, rows)).select("path", "license").collect())
        == expected
    )


def test_distinguishes_similar_licenses_and_reports_unknown_as_noassertion(spark):
    def format_with_bullets(name: str) -> str:
        paragraphs = re.sub(
            r"\d\. |(?=This software is)", "\n\n* ", TEMPLATES[name][-2]
        )
        return f"Copyright 2020 Made-Up Authors\n\n{paragraphs}"

    expected = {
        format_with_bullets("BSD-2-Clause"): "BSD-2-Clause",
        format_with_bullets("BSD-3-Clause"): "BSD-3-Clause",
        "Released under the License.": "NOASSERTION",
        "Licensed under the Made-Up License, Version 2.0.": "NOASSERTION",
    }
    rows = [(doc_id, f"{doc_id}/LICENSE", text) for doc_id, text in enumerate(expected)]
    result = sorted(scan_licenses(files(spark, rows)).collect())
    assert [row.license for row in result] == list(expected.values())


def test_similarity_is_tf_idf_cosine_and_root_license_is_inherited(spark):
    rows = [(1, "LICENSE", "license red red")] * 2 + [(2, "a/b", "red")]
    templates = {"Red": ["license red"], "Blue": ["license blue"]}
    license_idf = (1 + math.log(4 / 3)) * math.log(2)
    red_idf = math.log(3)
    red_tf_idf = (1 + math.log(2)) * red_idf
    cosine = (license_idf**2 + red_tf_idf * red_idf) / math.hypot(
        license_idf, red_tf_idf
    )
    cosine /= math.hypot(license_idf, red_idf)
    for row in scan_licenses(files(spark, rows), templates).collect():
        assert (row.license, row.similarity) == ("Red", pytest.approx(cosine))


def test_detects_notice_containing_only_template_words(spark):
    headers = [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ]
    rows = [
        (doc_id, f"{doc_id}/a.txt", f"{line}\n{random_text(doc_id, 80)}")
        for doc_id, line in enumerate(headers)
    ]
    result = scan_licenses(files(spark, rows)).collect()
    assert [(row.license, row.basis) for row in result] == [
        ("CC-BY-NC-4.0", "notice")
    ] * 2


def test_detects_all_custom_template_subsets_above_similarity_threshold(spark):
    # All six words are equally frequent, so a subset's cosine similarity is sqrt(size / 6).
    words = "share these pages freely among friends".split()
    subsets = [subset for size in range(1, 7) for subset in combinations(words, size)]
    rows = [
        (doc_id, f"{doc_id}/a.txt", " ".join(subset))
        for doc_id, subset in enumerate(subsets)
    ]
    result = sorted(
        scan_licenses(files(spark, rows), {"Own": [" ".join(words)]}).collect()
    )
    assert [row.license for row in result] == [
        "Own" if len(subset) >= 3 else None for subset in subsets
    ]


def test_single_alphabetic_word_matches_only_in_license_file(spark):
    rows = [
        (1, "a/de.txt", "Komm doch\nmit."),
        (2, "b/LICENSE", "MIT"),
        (3, "c/x.txt", "CC0"),
    ]
    result = scan_licenses(
        files(spark, rows), {"MIT": ["MIT terms"], "CC0": ["CC0 terms"]}
    )
    assert [row.license for row in sorted(result.collect())] == [None, "MIT", "CC0"]


def test_empty_input(spark):
    assert scan_licenses(files(spark, [])).collect() == []
