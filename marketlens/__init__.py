"""Market prices and financial news analytics as Spark jobs.

The package turns raw vendor files and broker topics into keyed tables (assets, quotes,
daily bars, measures, news) and answers market, asset and news questions over them.

Layout:
  sources/    readers and writers: tables, feed bodies, topics, the versioned table store
  functions/  column expressions: time parsing, strict JSON, label normalisation, prompts
  operators/  DataFrame -> DataFrame building blocks: decoding, validation, merges, windows
  plans/      named jobs over a folder of input tables, each returning a DataFrame
  streaming/  Structured Streaming jobs that keep the keyed tables current
"""

__version__ = "0.1.0"
