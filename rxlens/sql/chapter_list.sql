SELECT DISTINCT chapter_code, chapter FROM bnf
