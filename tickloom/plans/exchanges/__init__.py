"""Exchange codes and the groups they are listed under."""
