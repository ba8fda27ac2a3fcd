from ballotry.cli import main

main()
