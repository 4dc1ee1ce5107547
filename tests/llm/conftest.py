from hypothesis import settings

# Disable deadlines: Arrow loads its libraries on first use, a delay unrelated to the tested code.
settings.register_profile("unhurried", deadline=None)
settings.load_profile("unhurried")
