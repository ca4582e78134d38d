from airtrace.cli import main

main()
