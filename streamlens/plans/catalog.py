"""Every batch query of the library by name, for tools and tests."""

from __future__ import annotations

from streamlens.plans import text_queries as tq
from streamlens.plans import weather_queries as wq

QUERIES = {
    "letter_counts": tq.letter_counts,
    "character_counts": tq.character_counts,
    "character_occurrences": tq.character_occurrences,
    "upper_letter_map": tq.upper_letter_map,
    "letter_counts_by_lang": tq.letter_counts_by_lang,
    "letter_counts_by_doc": tq.letter_counts_by_doc,
    "letter_share_by_lang": tq.letter_share_by_lang,
    "composite_letter_counts": tq.composite_letter_counts,
    "udtf_character_rows": tq.udtf_character_rows,
    "lower_case_lines": tq.lower_case_lines,
    "hello_prefix_lines": tq.hello_prefix_lines,
    "greeting_filter": tq.greeting_filter,
    "greeting_frequencies": tq.greeting_frequencies,
    "greeting_counts_per_file": tq.greeting_counts_per_file,
    "greeting_counts_per_window": tq.greeting_counts_per_window,
    "udf_map_filter": tq.udf_map_filter,
    "keyed_statistics": wq.keyed_statistics,
    "windowed_statistics": wq.windowed_statistics,
    "hourly_statistics": wq.hourly_statistics,
    "statistics_lines": wq.statistics_lines,
    "readings_per_location": wq.readings_per_location,
    "combine_per_key_statistics": wq.combine_per_key_statistics,
    "reading_windows": wq.reading_windows,
    "format_measurements": wq.format_measurements,
    "reading_lateness": wq.reading_lateness,
    "dropped_readings": wq.dropped_readings,
    "lateness_summary": wq.lateness_summary,
    "lateness_per_minute": wq.lateness_per_minute,
    "lateness_options": wq.lateness_options,
    "sensor_fault_job": wq.sensor_fault_job,
    "copied_weather_files": wq.copied_weather_files,
    "weather_archive_load_job": wq.weather_archive_load_job,
    "weather_normals_job": wq.weather_normals_job,
    "pane_history": wq.pane_history,
    "pane_revisions": wq.pane_revisions,
    "parse_weather_lines": wq.parse_weather_lines,
    "weather_line_rejects": wq.weather_line_rejects,
    "weather_rejects_per_file": wq.weather_rejects_per_file,
    "parse_weather_lines_strict": wq.parse_weather_lines_strict,
    "watched_weather_files": wq.watched_weather_files,
    "file_line_lateness": wq.file_line_lateness,
    "file_pane_history": wq.file_pane_history,
    "location_variants": wq.location_variants,
}
