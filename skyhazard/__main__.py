from skyhazard.cli import main

main()
