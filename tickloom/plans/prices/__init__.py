"""Jobs on the raw price panel: features, validation, corrections and feature profiling."""
