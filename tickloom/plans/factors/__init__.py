"""Parse and audit monthly three-factor files, merge their releases, and compound their returns."""
