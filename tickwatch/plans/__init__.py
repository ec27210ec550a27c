"""Multi-step plans: gated refresh and publishing, model builds, gate replay, ad-hoc SQL."""
