"""DataFrame-to-DataFrame operators of the study, from raw events to zone flows."""
