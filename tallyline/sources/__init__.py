"""Sources and sinks: input tables, text folders, topics, relational
imports, warehouse tables and keyed snapshot stores."""
