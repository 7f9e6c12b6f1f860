WITH codes AS (SELECT DISTINCT bnf_code AS raw_code FROM hospital_rx),
ch AS (SELECT DISTINCT chapter_code, chapter FROM bnf)
SELECT c.raw_code, ch.chapter_code, COALESCE(ch.chapter, 'Unknown chapter') AS bnf_chapter
FROM codes c JOIN ch ON ch.chapter_code = left(c.raw_code, 2)
