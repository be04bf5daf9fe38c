"""Jobs that prepare text for training language models: filtering, removal of
repeats, search, formatting, token counts and packing."""
