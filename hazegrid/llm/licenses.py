"""Detect each source file's licence from its own notice or its parent folders, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    exists,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from hazegrid.llm.columns import bind, part_spans, sanitized_text
from hazegrid.llm.license_templates import RESERVED, builtin_templates
from hazegrid.operators.salting import (
    join_salted_groups,
    explode_salts,
    collect_salt_mask,
)
from hazegrid.storage import new_scratch_path, save, snapshot, temporary_snapshots

UNRECOGNISED = "NOASSERTION"

_LICENSE_FAMILY_PATTERN = (
    r"(?:mit|bsd|apache|[al]?gpl|mpl|isc|cc0)(?:[-_]?v?\d++(?:\.\d++)*+)?"
)
_LICENSE_FILE_PATTERN = (
    rf"(?i)(?:^|/)(?:{_LICENSE_FAMILY_PATTERN}[-_.])?(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+(?:\.\d+)*|\.{_LICENSE_FAMILY_PATTERN})?"
    r"(?:\.(?:txt|md|rst|lesser|lib))?$"
)
_KEYWORD_PATTERN = r"licen[cs]e|copyright|rights\W++reserved|public\W++domain|permission|redistribut|creative\W++commons"
_MAX_EXTRA_KEYWORDS = 300
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}]*\n"
_MAX_WINDOW_PARAGRAPHS = 5  # fits the BSD 3-Clause License; longer notices are captured by the keyword chain pattern
_COMMENT_DELIMITERS = [
    (r"/\*", r"\*/"),
    ("<!--", "-->"),
    ('"{3}', '"{3}'),
    ("'{3}", "'{3}"),
]
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%)[^\n]*+\n?)++"
_COPYRIGHT_HOLDER_PATTERN = r"(?m)^[^\w\n]*+copyright\W++(?:c\W++)?\d{4}.*?(?=all rights reserved|licen[cs]e|released|permission|$)"
_WORD = r"\d++(?:\.\d++)*+|\p{L}++"

_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_ID_PATTERN = r"[ \t(]*+\w++(?:[.-]\w++)*+\+?[ \t)]*+"
_SPDX_LINE_PATTERN = (
    rf"{_SPDX_TAG}({_SPDX_ID_PATTERN}(?:(?i:AND|OR|WITH)\b{_SPDX_ID_PATTERN})*+)"
)


def _words(text: Column) -> Column:
    """Split text into normalised words and numbers, excluding copyright holder names."""
    cleaned = regexp_replace(lower(text), _COPYRIGHT_HOLDER_PATTERN, "")
    normalised = regexp_replace(
        replace(cleaned, lit("licence"), lit("license")), r"(?<=\d)\.0\b", ""
    )
    return regexp_extract_all(normalised, lit(_WORD), 0)


def _build_keyword_pattern(templates: DataFrame) -> str:
    """Build the regex used to prefilter candidate passages.

    It matches common licence keywords, plus the longest words of each template that contains none of those keywords.
    """
    longest_first = array_sort(
        array_distinct(_words(col("text"))), lambda a, b: F.length(b) - F.length(a)
    )
    extra_keywords = templates.filter(
        ~col("text").rlike(f"(?i){_KEYWORD_PATTERN}")
    ).select(explode(F.slice(longest_first, 1, 3)))
    words = [
        word for (word,) in extra_keywords.distinct().take(_MAX_EXTRA_KEYWORDS + 1)
    ]
    if len(words) > _MAX_EXTRA_KEYWORDS:
        return f"(?:{_WORD})"
    return (
        f"(?iu:{'|'.join([_KEYWORD_PATTERN, *words])})"
        if words
        else f"(?i:{_KEYWORD_PATTERN})"
    )


def _extract_spans(text: Column, pattern: str, between: bool = False) -> Column:
    """Extract the regex matches, or the text `between` them, as structs of `start`, `end` and `text`."""

    def with_spans(parts: Column) -> Column:
        gaps = array_prepend(matches, lit("")) if between else split(text, pattern)
        return zip_with(
            part_spans(gaps, parts),
            parts,
            lambda span, part: span.withField("text", part),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    segments = split(text, pattern) if between else matches
    return bind(segments, lambda parts: when(size(parts) > 0, with_spans(parts)))


def _paragraph_windows(paragraphs: Column, keyword_pattern: str) -> Column:
    """Build sliding windows of paragraphs containing a keyword, allowing one paragraph without one at each end."""

    def merge_window(window: Column) -> Column:
        bounds = window[0]["start"].alias("start"), element_at(window, -1)["end"].alias(
            "end"
        )
        return struct(*bounds, array_join(window["text"], "\n\n").alias("text"))

    def build_windows(has_keyword: Column) -> Column:
        def windows_of_length(length: int) -> Column:
            edge_offset = min(length - 1, 1)

            def is_valid_window(first: Column) -> Column:
                last = first + length - 1
                has_valid_start = get(has_keyword, first) | get(
                    has_keyword, first + edge_offset
                )
                return (
                    (last < size(has_keyword))
                    & has_valid_start
                    & (get(has_keyword, last) | get(has_keyword, last - edge_offset))
                )

            start_indices = F.filter(
                sequence(lit(0), size(has_keyword) - 1), is_valid_window
            )
            return transform(
                start_indices, lambda first: F.slice(paragraphs, first + 1, length)
            )

        return transform(
            concat(*map(windows_of_length, range(1, _MAX_WINDOW_PARAGRAPHS + 1))),
            merge_window,
        )

    return bind(
        transform(
            paragraphs, lambda paragraph: paragraph["text"].rlike(keyword_pattern)
        ),
        build_windows,
    )


def _extract_candidate_passages(
    text: Column, is_license_file: Column, keyword_pattern: str
) -> Column:
    """Extract the lines, comments, docstrings and paragraphs anywhere in a text that may contain a licence notice.

    For licence files, the full text is also a candidate. A notice with no delimiters is captured as a range of lines
    with closely spaced keywords.
    """
    keyword_chain = rf"(?im)^.*?{keyword_pattern}(?:(?s:.){{0,500}}?(?:{keyword_pattern}|warrant|\bliab|damage))*+.*"
    delimited_patterns = (
        rf"(?s){opening}.*?(?:{closing}|\z)" for opening, closing in _COMMENT_DELIMITERS
    )
    span_arrays = array(
        _extract_spans(text, "\n", between=True),
        *(
            _extract_spans(text, pattern)
            for pattern in (_COMMENT_BLOCK_PATTERN, keyword_chain, *delimited_patterns)
        ),
        bind(
            _extract_spans(text, _PARAGRAPH_BREAK_PATTERN, between=True),
            lambda paragraphs: _paragraph_windows(paragraphs, keyword_pattern),
        ),
        when(is_license_file, _extract_spans(text, r"\n\s*\n", between=True)),
    )
    keyword_passages = F.filter(
        flatten(array_compact(span_arrays)),
        lambda passage: passage["text"].rlike(keyword_pattern),
    )
    full_text = array(
        struct(lit(0).alias("start"), F.length(text).alias("end"), text.alias("text"))
    )
    candidates = array(
        when(text.rlike(keyword_pattern), keyword_passages),
        when(is_license_file, full_text),
    )
    return flatten(array_compact(candidates))


def _extract_spdx_licenses(text: Column) -> Column:
    """Extract lowercase licence ids from SPDX expressions, dropping exceptions and "-only" or "-or-later" suffixes."""
    expressions = lower(
        array_join(regexp_extract_all(text, lit(_SPDX_LINE_PATTERN), 1), " ")
    )
    license_ids = regexp_replace(
        expressions,
        r"(?<![\w.-])(?:and|or|with\s++\S++)(?![\w.-])|-only\b|-or-later\b",
        " ",
    )
    return when(
        text.contains(_SPDX_TAG),
        array_distinct(regexp_extract_all(license_ids, lit(r"[\w.-]++"), 0)),
    )


def _term_frequencies(texts: DataFrame, key: str) -> DataFrame:
    """Compute the sublinear term frequency, 1 + log(count), per `key` and `term` (unigram or bigram)."""

    def with_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, index: concat(word, lit(" "), get(words, index + 1))
        )
        return concat(words, array_compact(bigrams))

    term = explode(bind(_words(col("text")), with_bigrams)).alias("term")
    return (
        texts.select(key, term)
        .groupBy(key, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def match_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the best-matching `license` and its `similarity` for the `text` of each `passage`, including ties.

    Passages that share no term with any template are omitted. The score is the cosine similarity of sparse TF-IDF
    vectors, joined on their terms. IDF is computed over licences, so a result does not depend on the other passages
    scanned, and out-of-vocabulary terms get the maximum IDF. `same_version` is true if the passage contains every
    number that appears in both the licence name and the template.
    """
    keyed_templates = templates.select(
        struct("license", xxhash64("text").alias("wording")).alias("template"), "text"
    )
    template_terms = snapshot(
        _term_frequencies(keyed_templates.distinct(), "template"), "template-terms"
    )
    n_licenses = template_terms.select("template.license").distinct().count()
    max_idf = log(lit(1.0 + n_licenses))
    idf = template_terms.groupBy("term").agg(
        log(1 + n_licenses / count_distinct("template.license")).alias("idf")
    )
    is_version = col("term").rlike(r"^\d") & array_contains(
        _words(col("template.license")), col("term")
    )
    weighted = template_terms.join(idf, "term").withColumns(
        {"weight": expr("tf * idf"), "is_version": is_version}
    )
    template_norms = weighted.groupBy("template").agg(
        expr("sqrt(sum(weight * weight)) AS norm"),
        count_if("is_version").alias("n_numbers"),
    )
    posting = expr(
        "struct(template, weight / norm AS unit_weight, is_version, n_numbers)"
    )
    postings = (
        weighted.join(template_norms, "template")
        .groupBy("term", "idf")
        .agg(collect_list(posting).alias("postings"))
    )

    # Every aggregation below is per passage, so partitioning by passage avoids shuffling the exploded terms. The explicit
    # partition count prevents coalescing, because exploding into terms multiplies the data size.
    partitioned = passages.repartition(
        4 * int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "passage",
    )
    terms = _term_frequencies(partitioned, "passage").join(
        snapshot(postings, "template-postings"), "term", "left"
    )
    vectors = terms.select(
        "passage", "postings", (col("tf") * coalesce("idf", max_idf)).alias("weight")
    )
    passage_norms = vectors.groupBy("passage").agg(
        expr("sqrt(sum(weight * weight)) AS norm")
    )
    best_matches = (
        vectors.select("passage", "weight", inline("postings"))
        .groupBy("passage", "template", "n_numbers")
        .agg(
            expr("round(sum(weight * unit_weight), 9) AS product"),
            expr("count_if(is_version) AS n_shared"),
        )
        .withColumn(
            "rank", expr("rank() OVER (PARTITION BY passage ORDER BY product DESC)")
        )
        .filter("rank = 1")
        .groupBy("passage", "template.license", "product")
        .agg(expr("bool_or(n_shared = n_numbers) AS same_version"))
    )
    return best_matches.join(passage_norms, "passage").selectExpr(
        "passage", "license", "round(product / norm, 6) AS similarity", "same_version"
    )


def _drop_overlapping_matches(matches: Column) -> Column:
    """Apply non-maximum suppression: drop each match that overlaps an accepted match with higher similarity."""

    def add_match(accepted: Column, candidate: Column) -> Column:
        def suppresses_candidate(other: Column) -> Column:
            overlaps = (other["start"] < candidate["end"]) & (
                candidate["start"] < other["end"]
            )
            return overlaps & (other["similarity"] > candidate["similarity"])

        return when(exists(accepted, suppresses_candidate), accepted).otherwise(
            array_append(accepted, candidate)
        )

    return aggregate(sort_array(matches, asc=False), F.slice(matches, 1, 0), add_match)


def _detect_file_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the `licenses` and their minimum `similarity` for each `file` that declares a licence.

    Passages are deduplicated, so a notice shared by several files is matched only once.
    """
    passages = files.select("file", inline("passages")).withColumn(
        "passage", unhex(md5("text"))
    )
    unique_passages = snapshot(
        passages.groupBy("passage", "text").agg(collect_salt_mask("file")),
        "license-passages",
    )
    template_matches = match_templates(unique_passages, templates).filter(
        col("similarity") >= min_similarity
    )
    salted_matches = explode_salts(
        unique_passages.select("passage", "salts").join(template_matches, "passage")
    )
    notice_matches = (
        join_salted_groups(passages.drop("text"), salted_matches, ["passage"], "file")
        .filter("license IS NOT NULL")
        .selectExpr(
            "file",
            f"if(license = '{RESERVED}', 0, if(same_version, 2, 1)) AS weight",
            f"struct(similarity, if(same_version, license, '{UNRECOGNISED}') AS license, start, end) AS claim",
        )
    )
    known_licenses = templates.groupBy(lower("license").alias("name")).agg(
        F.min("license").alias("license")
    )
    spdx_matches = files.selectExpr("file", "explode(declared) AS name").join(
        snapshot(known_licenses, "names"), "name", "left"
    )
    all_matches = notice_matches.union(
        spdx_matches.selectExpr(
            "file",
            "2",
            f"struct(if(license IS NULL, NULL, 1D), coalesce(license, '{UNRECOGNISED}'), 0, 0)",
        )
    )
    top_priority_matches = (
        all_matches.groupBy("file", "weight")
        .agg(collect_set("claim").alias("claims"))
        .groupBy("file")
        .agg(max_by("claims", "weight").alias("claims"))
    )
    accepted_matches = top_priority_matches.select(
        "file", inline(_drop_overlapping_matches(col("claims")))
    )
    summary_expr = "struct(sort_array(collect_list(license)) AS licenses, min(similarity) AS similarity) AS own"
    per_license = accepted_matches.groupBy("file", "license").agg(
        F.max("similarity").alias("similarity")
    )
    return per_license.groupBy("file").agg(expr(summary_expr))


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return each `folder` with its salts and the licence of its nearest ancestor (or itself) with licence files."""
    combined_license = array_join(
        sort_array(collect_set(coalesce("license", lit(UNRECOGNISED)))), " AND "
    )
    license_info = struct(
        combined_license.alias("license"),
        F.min("own.similarity").alias("similarity"),
        F.min("path").alias("path"),
    )
    license_files = files.filter("is_license_file").withColumn(
        "license", explode_outer("own.licenses")
    )
    folder_licenses = license_files.groupBy(col("folder").alias("ancestor")).agg(
        license_info.alias("inherited")
    )

    folders = (
        files.filter("folder IS NOT NULL")
        .groupBy("folder")
        .agg(collect_salt_mask("file"))
    )
    ancestors = folders.selectExpr(
        "*",
        "explode(transform(sequence(0, size(folder)), depth -> slice(folder, 1, depth))) AS ancestor",
    )
    salted_licenses = explode_salts(
        ancestors.groupBy("ancestor")
        .agg(collect_salt_mask("folder"))
        .join(folder_licenses, "ancestor")
    )
    licensed_ancestors = join_salted_groups(
        ancestors, salted_licenses, ["ancestor"], "folder"
    ).filter("inherited IS NOT NULL")
    return licensed_ancestors.groupBy("folder", "salts").agg(
        max_by("inherited", size("ancestor")).alias("inherited")
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.7
) -> DataFrame:
    """Return `license`, `similarity`, `origin` and `license_path` for each row of `files` (`doc_id`, `path`, `text`).

    A file whose text matches any of `templates` (`license`, `text`) has origin `header`, or `license_file` if it has a
    licence file name. Its licence combines, with AND, the best match for each separate notice (including ties) and
    every licence named in an SPDX expression (including OR alternatives). Unknown SPDX ids are reported as NOASSERTION.
    So are notices whose version matches no template, unless the file also has a recognised one. All of these take
    precedence over "all rights reserved".

    Other files take the licence of the nearest ancestor folder containing licence files (origin `inherited`), or get a
    null licence if there is none (origin `none`). An unmatched licence file is reported as NOASSERTION, which is then
    inherited in place of any licence higher in the tree.

    Paths are slash-separated and start with the repository name. Files without a path cannot inherit a licence. Rows
    with null or duplicate ids or paths are each evaluated on their own text.
    """
    spark = files.sparkSession
    templates = (
        builtin_templates(spark)
        if templates is None
        else templates.select("license", "text").dropna()
    )
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    folder = bind(
        path_parts, lambda parts: F.slice(parts, 1, greatest(size(parts) - 1, lit(0)))
    )
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    texts = files.select(
        "doc_id", col("path").cast("string"), sanitized_text().alias("text")
    )
    text_without_spdx = when(
        col("text").contains(_SPDX_TAG), regexp_replace("text", _SPDX_LINE_PATTERN, "")
    )
    with temporary_snapshots(spark):
        parsed_files = snapshot(
            texts.withColumn("undeclared", coalesce(text_without_spdx, "text")).select(
                "doc_id",
                "path",
                monotonically_increasing_id().alias("file"),
                folder.alias("folder"),
                is_license_file.alias("is_license_file"),
                _extract_candidate_passages(
                    col("undeclared"),
                    is_license_file,
                    _build_keyword_pattern(templates),
                ).alias("passages"),
                _extract_spdx_licenses(col("text")).alias("declared"),
            ),
            "files",
        )
        file_licenses = _detect_file_licenses(parsed_files, templates, min_similarity)
        scanned_files = snapshot(
            parsed_files.drop("passages", "declared").join(
                file_licenses, "file", "left"
            ),
            "own-licenses",
        )
        resolved = join_salted_groups(
            scanned_files,
            explode_salts(_resolve_inherited_licenses(scanned_files)),
            ["folder"],
            "file",
        )

        def build_license_info(
            origin: str,
            name: Column | str,
            similarity: Column | str,
            path: Column | str,
        ) -> Column:
            fields = struct(name, similarity, lit(origin), path)
            return fields.cast(
                "struct<license: string, similarity: double, origin: string, license_path: string>"
            )

        own_or_unknown = coalesce(
            array_join("own.licenses", " AND "), lit(UNRECOGNISED)
        )
        license_info = (
            when(
                col("is_license_file"),
                build_license_info(
                    "license_file", own_or_unknown, "own.similarity", "path"
                ),
            )
            .when(
                isnotnull("own"),
                build_license_info("header", own_or_unknown, "own.similarity", "path"),
            )
            .when(
                isnull("inherited"),
                build_license_info("none", lit(None), lit(None), lit(None)),
            )
            .otherwise(
                build_license_info(
                    "inherited",
                    "inherited.license",
                    "inherited.similarity",
                    "inherited.path",
                )
            )
        )
        result = resolved.select("doc_id", "path", license_info.alias("found")).select(
            "doc_id", "path", "found.*"
        )
        return save(result, new_scratch_path(spark, "licenses"))
