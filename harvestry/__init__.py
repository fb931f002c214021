"""harvestry: a Spark engine that turns stored web captures of a marketplace and a
business directory into a verified business directory and a product catalog.

Modules:
  sources    -- reading and writing the engine's tables with declared schemas
  functions  -- column expressions: text cleaning, rules, HTML field location
  operators  -- DataFrame-to-DataFrame steps (pages, extraction, screening, selection)
  plans      -- end-to-end jobs and reports built from the operators
  streaming  -- incremental jobs on Structured Streaming
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
