"""DataFrame -> DataFrame operators over current tickets, decisions and changes."""
