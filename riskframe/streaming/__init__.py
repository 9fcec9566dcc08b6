"""Streaming jobs that incrementally update features and scores as files arrive.

A ``maintain_*`` function starts a streaming query on any streaming DataFrame with the expected schema,
such as one from ``feeds.watch_folder``. The checkpoint is stored in the output directory, so calling the
function again resumes the query. A ``stream_*`` job replays a stored table through that query and
returns the final result. This is also how a new output table is backfilled.

The sources have no event time and late rows are never dropped, so there are no watermarks:
the state store holds one small row per loan or applicant.
"""
