"""Independent DuckDB SQL that defines the expected results of this package's queries."""

POST_WORD_COUNT = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS position, word,
           count(*) AS occurrences
    FROM (SELECT unnest(string_split(data.title, ' ')) AS word FROM forum_posts)
    GROUP BY word ORDER BY 1 LIMIT 10
"""

PROPER_NOUN_COUNTS = """
    SELECT annotation.metadata.word AS word, count(*) AS occurrences
    FROM (SELECT unnest(pos) AS annotation FROM forum_posts)
    WHERE annotation.result IN ('NNP', 'NNPS') GROUP BY 1
"""
