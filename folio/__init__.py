"""folio: Spark-native analytics for large collections of scientific papers.

The library turns harvested bibliographic records and the delimited corpus
files derived from them (metadata, author lists, word bags) into DataFrames,
answers corpus questions (top words per subject, most active authors, author
vocabularies, TF-IDF), builds co-author and paper-similarity graphs and finds
their communities.  Every function takes and returns DataFrames; the caller
owns the SparkSession.

Sub-packages:

* ``sources``   - readers and writers (line files, JSON lines, OAI XML, JDBC,
                  catalog tables).
* ``functions`` - column expressions (identifier cleaning, date parsing, the
                  abstract tokeniser).
* ``operators`` - relational building blocks (questions, TF-IDF, graphs,
                  similarity joins, clustering).
* ``plans``     - complete jobs that read a folder of tables and return a
                  result, one per supported query.
* ``streaming`` - Structured Streaming jobs over the harvest record stream.
"""

__version__ = "0.1.0"
