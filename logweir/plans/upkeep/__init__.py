"""Store maintenance: retention, compaction, replays, summaries and exports."""
