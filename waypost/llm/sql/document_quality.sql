WITH texts AS (
    SELECT doc_id, source AS domain, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS said
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (
        FROM windows WHERE said IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, said) > 1
    ), range(3) steps(step)
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, domain, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n_repeat_words, 0) AS repeated,
        n_words < 50 OR 100 * repeated > 50 * n_words AS base_failed,
        base_failed OR n_symbols > 0.1::DOUBLE * n_words OR n_dup_lines > 0.3::DOUBLE * len(lines)
            OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS failed
    FROM texts LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT domain, count(*)::DOUBLE AS size, count_if(failed)::DOUBLE AS failures
    FROM counted WHERE domain IS NOT NULL GROUP BY domain
), fitted AS (
    SELECT sum(failures) / sum(size) AS mean,
        ((sum(failures ^ 2 / size) - sum(failures) * mean) / nullif(mean * (1 - mean), 0)
            - (count(*) - 1))
            / nullif(sum(size) - sum(size ^ 2) / sum(size) - (count(*) - 1), 0) AS correlation,
        if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength
    FROM hosts
), rates AS (
    SELECT domain, (failures + mean * strength) / (size + strength) AS rate FROM hosts, fitted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeated AS n_repeat_words, base_failed,
    NOT base_failed AND coalesce(rate, 0) <= 0.5 AS kept, domain, rate AS host_failure_rate
FROM counted LEFT JOIN rates USING (domain)
