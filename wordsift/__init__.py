"""wordsift: profile large collections of short strings with Spark.

The library answers the questions a password-list audit asks about one string
column -- how long the values are, which characters sit at which positions,
which words and whole values are most common, and how many values match weak
patterns or meet a composition policy -- as lazy DataFrame transformations.
"""

__version__ = "0.1.0"
