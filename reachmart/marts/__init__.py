"""The user mart, the campaign mart and their profiles, as pure DataFrame transformations."""
